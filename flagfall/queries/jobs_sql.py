"""The results of :mod:`flagfall.queries.jobs` in DuckDB's SQL."""

from flagfall.queries.cleaning_sql import CLEANED_CTES, build_cleaning_ctes
from flagfall.queries.encoding_sql import CATEGORIES, LABELS, RANGES, WEEKS
from flagfall.queries.geocoding_sql import LOCATION_CTES
from flagfall.queries.inputs_sql import (
    GREEN_CTE,
    CSV_LINE_CTES,
    TRIP_COLUMNS,
    expand_template,
)
from flagfall.sources.schemas import GREEN_MEASURES, GREEN_TRIP, TEXT

GREEN_BATCH_JOB = f"""
WITH {CLEANED_CTES}, {LOCATION_CTES}
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS index, lpep_pickup_datetime, lpep_dropoff_datetime,
    c.store_and_fwd_flag, t.pu_location, t.do_location, {", ".join(GREEN_MEASURES)},
    trip_distance_range, total_amount_range, week_number, date_range, indicators,
    pu_location_labels, do_location_labels, pu_latitude, pu_longitude, do_latitude, do_longitude
FROM cleaned t
JOIN ({RANGES.format(rows="cleaned")}) USING (row_id)
JOIN ({WEEKS.format(rows="cleaned")}) USING (row_id)
JOIN ({CATEGORIES.format(rows="cleaned")}) c USING (row_id)
JOIN ({LABELS.format(rows="cleaned")}) USING (row_id)
JOIN located USING (row_id)
"""

GREEN_STAGED_JOB = f"""
WITH {CSV_LINE_CTES}, {build_cleaning_ctes(f"SELECT line_id AS row_id, {TRIP_COLUMNS}, '2018-11' AS part FROM readable")}
SELECT 'routes' AS dataset, row_number() OVER (ORDER BY count(*) DESC, pu_location, do_location)::INT AS position,
    pu_location || ' to ' || do_location AS label, NULL::DOUBLE AS passenger_count, count(*)::DOUBLE AS value
FROM cleaned WHERE label IS NOT NULL GROUP BY pu_location, do_location QUALIFY position <= 10
UNION ALL
SELECT 'tip_by_passengers', row_number() OVER (ORDER BY passenger_count)::INT, NULL, passenger_count, avg(tip_amount)
FROM cleaned WHERE passenger_count IS NOT NULL GROUP BY passenger_count
UNION ALL
SELECT 'total_by_passengers', row_number() OVER (ORDER BY passenger_count)::INT, NULL, passenger_count,
    avg(total_amount)
FROM cleaned WHERE passenger_count IS NOT NULL GROUP BY passenger_count
UNION ALL
SELECT 'trips_by_weekday', row_number() OVER (ORDER BY min(isodow(lpep_pickup_datetime)))::INT,
    dayname(lpep_pickup_datetime) AS name, NULL, count(*)
FROM cleaned GROUP BY name
UNION ALL
SELECT 'distance_by_day_type', row_number() OVER (ORDER BY min(isodow(lpep_pickup_datetime)))::INT,
    if(isodow(lpep_pickup_datetime) > 5, 'Weekend', 'Weekday') AS name, NULL, avg(trip_distance)
FROM cleaned GROUP BY name
"""

_MODE = "(SELECT # FROM step_0 WHERE # IS NOT NULL GROUP BY # ORDER BY count(*) DESC, # LIMIT 1)"
GREEN_AUDIT_LOOKUP = f"""
WITH {CLEANED_CTES}
FROM (VALUES
    (0, 'congestion_surcharge', 'NaN', '0.0'),
    (1, 'ehail_fee', 'NaN', '0.0'),
    (2, 'payment_type', 'None', {expand_template(_MODE, ["payment_type"])}),
    (3, 'passenger_count', 'NaN', printf('%.1f', {expand_template(_MODE, ["passenger_count"])})),
    (4, 'store_and_fwd_flag', 'None', {expand_template(_MODE, ["store_and_fwd_flag"])}),
    (5, 'trip_distance_range', 'Short', '0'),
    (6, 'trip_distance_range', 'Medium', '1'),
    (7, 'trip_distance_range', 'Long', '2'),
    (8, 'trip_distance_range', 'Very Long', '3'),
    (9, 'trip_distance_range', 'Extremely Long', '4'),
    (10, 'total_amount_range', 'Very Low', '0'),
    (11, 'total_amount_range', 'Low', '1'),
    (12, 'total_amount_range', 'Medium', '2'),
    (13, 'total_amount_range', 'High', '3'),
    (14, 'total_amount_range', 'Very High', '4'),
    (15, 'store_and_fwd_flag', 'N', '0'),
    (16, 'store_and_fwd_flag', 'Y', '1')
) entries(seq, column_name, original_value, imputed_value)
"""

GREEN_TABLE_LOAD = f"WITH {GREEN_CTE} SELECT row_number() OVER (ORDER BY row_id) - 1 AS index, * FROM green"

_TEXT_COLUMNS = [field.name for field in GREEN_TRIP if field.dataType == TEXT]
GREEN_CSV_EXPORT = f"""WITH {GREEN_CTE} SELECT * REPLACE ({expand_template("nullif(#, '') AS #", _TEXT_COLUMNS)}) FROM green"""
