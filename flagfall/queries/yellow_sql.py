"""The results of :mod:`flagfall.queries.yellow` in DuckDB's SQL."""

from flagfall.queries.inputs_sql import YELLOW_CTE, YELLOW_MEASURES, expand_template
from flagfall.sources.schemas import TEXT, YELLOW_TRIPS

RIDE = "tpep_pickup_datetime, tpep_dropoff_datetime, pu_location, do_location, trip_distance"
_TEXTS = [field.name for field in YELLOW_TRIPS if field.dataType == TEXT]
_CODED = [*_TEXTS, "is_weekend"]
_PAGE = """
    SELECT '#' AS column_name, # AS original_value,
        (row_number() OVER (ORDER BY count(*) DESC, #) - 1)::DOUBLE AS label_after_encoding
    FROM cleaned GROUP BY #
"""

_CLEANED = f"""{YELLOW_CTE}, kept AS (
    FROM yellow
    QUALIFY row_number() OVER (PARTITION BY {RIDE} ORDER BY {expand_template("# DESC NULLS LAST", YELLOW_TRIPS.names)}) = 1
), cleaned AS MATERIALIZED (
    SELECT * REPLACE (
            {expand_template("coalesce(#, 0) AS #", YELLOW_MEASURES)},
            {expand_template("if(# IS NULL OR contains(#, 'Unknown'), 'Unknown', #) AS #", _TEXTS)}
        ),
        (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60 AS trip_duration_m,
        if(isodow(tpep_pickup_datetime) > 5, 'Weekend', 'Weekday') AS is_weekend,
        ceil((day(tpep_pickup_datetime) - 1) / 7)::INT AS week_number
    FROM kept
), book AS ({expand_template(_PAGE, _CODED, "UNION ALL")})"""

YELLOW_CLEAN_TRIPS = f"WITH {_CLEANED} FROM cleaned"
YELLOW_DECODED_TRIPS = YELLOW_CLEAN_TRIPS
YELLOW_CODE_BOOK = f"WITH {_CLEANED} FROM book"

YELLOW_BATCH_JOB = f"""
WITH {_CLEANED}
SELECT * EXCLUDE ({", ".join(_CODED)}),
    {expand_template("(SELECT label_after_encoding FROM book WHERE column_name = '#' AND original_value = t.#) AS #", _CODED)}
FROM cleaned t
"""

_GAPS = """
    SELECT '#' AS column_name, count(*) - count(#) AS missing, avg((# IS NULL)::INT) AS missing_fraction,
        100 * missing_fraction AS missing_pct, (SELECT 100 * avg((# IS NULL)::INT) FROM cleaned) AS missing_pct_after
    FROM kept
"""
YELLOW_MISSING_REPORT = (
    f"WITH {_CLEANED} {expand_template(_GAPS, YELLOW_TRIPS.names, 'UNION ALL')}"
)

YELLOW_SAME_LOCATION_TRIPS = (
    f"WITH {YELLOW_CTE} FROM yellow WHERE pu_location = do_location"
)

YELLOW_FARE_BY_PAYMENT = f"""
WITH {_CLEANED} SELECT payment_type, avg(fare_amount) AS average_fare FROM cleaned GROUP BY ALL
"""

YELLOW_DISTANCE_BY_WEEKEND = f"""
WITH {_CLEANED} SELECT is_weekend, avg(trip_distance) AS average_distance FROM cleaned GROUP BY ALL
"""

YELLOW_TRIPS_BY_DAY_OF_MONTH = f"""
WITH {_CLEANED}
SELECT row_number() OVER (ORDER BY trip_count DESC, day_of_month NULLS LAST)::INT AS position, *
FROM (SELECT day(tpep_pickup_datetime)::INT AS day_of_month, count(*) AS trip_count FROM cleaned GROUP BY ALL)
"""

YELLOW_TOTAL_FOR_GROUPS = f"""
WITH {_CLEANED} SELECT avg(total_amount) AS average_total FROM cleaned WHERE passenger_count > 2
"""

YELLOW_TIP_SINGLE_VS_MULTIPLE = f"""
WITH {_CLEANED}
SELECT 'Single' AS passenger_type, avg(tip_amount) AS average_tip FROM cleaned WHERE passenger_count = 1
UNION ALL
SELECT 'Multiple', avg(tip_amount) FROM cleaned WHERE passenger_count > 1
"""

YELLOW_WEEKEND_ROUTES = f"""
WITH {_CLEANED}
SELECT pu_location, do_location, count(*) AS trip_count, rank() OVER (ORDER BY count(*) DESC)::INT AS route_rank
FROM cleaned WHERE is_weekend = 'Weekend' AND 'Unknown' NOT IN (pu_location, do_location)
GROUP BY pu_location, do_location
"""
