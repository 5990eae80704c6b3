"""The results of :mod:`flagfall.queries.deliveries` in DuckDB's SQL."""

from flagfall.queries.cleaning_sql import build_cleaning_ctes
from flagfall.queries.encoding_sql import CATEGORIES
from flagfall.queries.inputs_sql import (
    IS_NUMBER,
    CSV_LINE_CTES,
    TRIP_COLUMNS,
    expand_template,
)
from flagfall.sources.schemas import GREEN_MEASURES

GREEN_CSV_INGEST = f"WITH {CSV_LINE_CTES} SELECT * EXCLUDE (file_month) FROM readable"

GREEN_CSV_REJECTS = f"""
WITH {CSV_LINE_CTES} SELECT line_id, file_name, line_no, line_text, reason FROM judged_lines WHERE reason IS NOT NULL
"""

CSV_SCHEMA_REPORT = f"""
WITH {CSV_LINE_CTES}, headers AS (
    SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS raw_name
    FROM (
        FROM split_lines WHERE line_no = 1 AND fields IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1
    )
), body AS (
    SELECT h.*, fields[position] AS f, f IN ('', 'NA', 'NaN') AS is_gap
    FROM headers h LEFT JOIN split_lines s ON s.file_name = h.file_name AND len(fields) = width AND line_no > 1
)
SELECT file_name, position, raw_name, replace(lower(raw_name), ' ', '_') AS column_name,
    count(*) FILTER (is_gap) AS missing,
    CASE WHEN bool_or(NOT is_gap AND NOT {IS_NUMBER}) THEN 'string'
        WHEN count(f) > 0 AND missing = 0 AND NOT bool_or(contains(f, '.')) THEN 'bigint'
        ELSE 'double' END AS inferred_type
FROM body GROUP BY file_name, position, raw_name
"""

_PROFILE = """
    SELECT file_month, '#' AS column_name, count(*) AS row_count,
        100 * (count(*) - count(#)) / count(*) AS missing_pct, median(#) AS median_value
    FROM readable WHERE file_month IS NOT NULL GROUP BY file_month
"""
MONTHLY_COLUMN_PROFILE = f"""
WITH {CSV_LINE_CTES}
SELECT *, lag(missing_pct) OVER earlier AS previous_missing_pct, lag(median_value) OVER earlier AS previous_median
FROM ({expand_template(_PROFILE, GREEN_MEASURES, "UNION ALL")})
WINDOW earlier AS (PARTITION BY column_name ORDER BY file_month)
"""

MONTHLY_BACKFILL = f"""
WITH {CSV_LINE_CTES}, {build_cleaning_ctes(f"SELECT line_id AS row_id, {TRIP_COLUMNS}, file_month AS part FROM readable")}
SELECT file_month, readable_lines, count(row_id) AS trips, coalesce(sum(trip_distance), 0) AS distance_sum,
    coalesce(sum(fare_amount), 0) AS fare_sum, coalesce(sum(tip_amount), 0) AS tip_sum,
    coalesce(sum(total_amount), 0) AS total_sum
FROM (SELECT file_month, count(*) AS readable_lines FROM readable WHERE file_month IS NOT NULL GROUP BY ALL)
LEFT JOIN cleaned ON part = file_month
GROUP BY ALL
"""

ENCODED_TRIP_HISTORY = f"""
WITH {CSV_LINE_CTES}, {build_cleaning_ctes(f"SELECT line_id AS row_id, {TRIP_COLUMNS}, file_month AS part FROM readable")}, book AS (
    SELECT place, (row_number() OVER (ORDER BY min(part), place) - 1)::INT AS code
    FROM (SELECT part, unnest([pu_location, do_location]) AS place FROM cleaned) WHERE place IS NOT NULL GROUP BY place
)
SELECT row_id AS line_id, part AS file_month, c.store_and_fwd_flag, indicators, pu_location, do_location,
    a.code AS pu_location_labels, b.code AS do_location_labels
FROM cleaned JOIN ({CATEGORIES.format(rows="cleaned")}) c USING (row_id)
LEFT JOIN book a ON a.place = pu_location LEFT JOIN book b ON b.place = do_location
"""

LATE_TRIP_MERGE = f"""
WITH {CSV_LINE_CTES}, history AS (
    SELECT {TRIP_COLUMNS}, list(file_month) AS came_in FROM readable
    WHERE file_month IS NOT NULL AND lpep_pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT pickup_month, count(*) AS trips, count(*) FILTER (NOT list_contains(came_in, pickup_month)) AS moved_trips,
    coalesce(sum(total_amount), 0) AS total_sum
FROM (SELECT *, strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month FROM history)
GROUP BY ALL
"""

RESENT_TRIPS_BY_FILE = f"""
WITH {CSV_LINE_CTES}
SELECT file_name, count(*) AS readable_lines, count(*) FILTER (overall = 1) AS new_trips,
    count(*) FILTER (in_file > 1) AS repeated_in_file, count(*) FILTER (in_file = 1 AND overall > 1) AS from_other_file
FROM (
    SELECT file_name, row_number() OVER (PARTITION BY {TRIP_COLUMNS} ORDER BY line_id) AS overall,
        row_number() OVER (PARTITION BY {TRIP_COLUMNS}, file_name ORDER BY line_id) AS in_file
    FROM readable JOIN green_csv_lines USING (line_id)
)
GROUP BY ALL
"""
