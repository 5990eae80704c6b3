"""The final results of :mod:`flagfall.queries.streams` in DuckDB's SQL."""

from flagfall.queries.cleaning_sql import (
    CORRECTED_VALUES,
    IS_FARE_OUTLIER,
    PREDICTION,
    fare_regression_sql,
)
from flagfall.queries.geocoding_sql import ADD_COORDINATES
from flagfall.queries.inputs_sql import (
    GREEN_CTE,
    HAS_NEGATIVE,
    HAS_VALID_TOTAL,
    IN_MONTH,
    CSV_LINE_CTES,
    TRIP_COLUMNS,
    YELLOW_CTE,
)
from flagfall.queries.quality_sql import ABSOLUTE_FARES_CTE
from flagfall.queries.yellow_sql import RIDE

STREAM_CSV_INGEST = f"""
WITH {CSV_LINE_CTES}
SELECT l.file_name, count(*) AS lines, count(j.line_id) - count(reason) AS accepted, count(reason) AS rejected
FROM green_csv_lines l LEFT JOIN judged_lines j USING (line_id) GROUP BY ALL
"""

STREAM_CORRECT_TRIPS = f"""
WITH {GREEN_CTE} SELECT * {CORRECTED_VALUES} FROM (SELECT DISTINCT {TRIP_COLUMNS} FROM green WHERE {IN_MONTH})
"""

STREAM_ROUTE_COUNTS = f"""
WITH {GREEN_CTE}
SELECT pu_location, do_location, count(*) AS trip_count, avg(abs(tip_amount)) AS average_tip,
    avg(abs(total_amount)) AS average_total, max(lpep_pickup_datetime) AS last_pickup
FROM green WHERE {IN_MONTH} AND pu_location IS NOT NULL AND do_location IS NOT NULL GROUP BY ALL
"""

STREAM_DAILY_QUALITY = f"""
WITH {GREEN_CTE}
SELECT coalesce(strftime(lpep_pickup_datetime, '%Y-%m-%d'), 'none') AS pickup_day, count(*) AS row_count,
    count(*) FILTER ({HAS_NEGATIVE}) AS negative_rows,
    count(*) FILTER (payment_type = 'Uknown' OR passenger_count = 333) AS misspelt_rows,
    count(*) FILTER (payment_type IS NULL OR passenger_count IS NULL OR store_and_fwd_flag IS NULL) AS incomplete_rows,
    count(*) FILTER (NOT {HAS_VALID_TOTAL}) AS wrong_totals
FROM green GROUP BY ALL
"""

STREAM_ADD_COORDINATES = ADD_COORDINATES

STREAM_FARE_ALERTS = f"""
WITH {GREEN_CTE}, {ABSOLUTE_FARES_CTE},
earlier AS (FROM fares WHERE lpep_pickup_datetime::DATE BETWEEN '2018-11-01' AND '2018-11-15')
SELECT row_id, trip_distance, fare_amount, {PREDICTION} AS expected_fare
FROM fares LEFT JOIN {fare_regression_sql("earlier", keys="true")} l ON true
WHERE lpep_pickup_datetime >= '2018-11-16' AND {IS_FARE_OUTLIER}
"""

STREAM_YELLOW_HOURLY_TRIPS = f"""
WITH {YELLOW_CTE}
SELECT date_trunc('hour', tpep_pickup_datetime) AS pickup_hour,
    if(pu_location IS NULL OR contains(pu_location, 'Unknown'), 'Unknown', pu_location) AS pu_location,
    count(*) AS trip_count, sum(coalesce(abs(trip_distance), 0)) AS distance_sum
FROM (SELECT DISTINCT {RIDE} FROM yellow WHERE tpep_pickup_datetime IS NOT NULL) GROUP BY 1, 2
"""
