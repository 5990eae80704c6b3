"""The results of :mod:`flagfall.queries.fleets` in DuckDB's SQL."""

from flagfall.queries.inputs_sql import GREEN_CTE, TRIP_COLUMNS, YELLOW_CTE
from flagfall.queries.yellow_sql import RIDE

_GREEN_TRIP_KEY = RIDE.replace("tpep_", "lpep_")


def _duplicate_count_sql(fleet: str, match_rule: str, columns: str) -> str:
    return f"""
    SELECT *, row_count - distinct_count AS surplus FROM (
        SELECT '{fleet}' AS fleet, '{match_rule}' AS match_rule, (SELECT count(*) FROM {fleet}) AS row_count,
            count(*) AS distinct_count
        FROM (SELECT DISTINCT {columns} FROM {fleet})
    )"""


DUPLICATE_REPORT = f"""
WITH {GREEN_CTE}, {YELLOW_CTE}
{_duplicate_count_sql("green", "whole_row", TRIP_COLUMNS)} UNION ALL {_duplicate_count_sql("green", "trip_key", _GREEN_TRIP_KEY)} UNION ALL
{_duplicate_count_sql("yellow", "whole_row", "*")} UNION ALL {_duplicate_count_sql("yellow", "trip_key", RIDE)}
"""

FLEET_WEEKLY_SUMMARY = f"""
WITH {GREEN_CTE}, {YELLOW_CTE}, rides(is_green, pickup, dropoff, pu_location, do_location, miles) AS (
    SELECT true, {_GREEN_TRIP_KEY} FROM green UNION SELECT false, {RIDE} FROM yellow
)
SELECT date_trunc('week', pickup)::DATE AS week_start, split_part(pu_location, ',', 1) AS city,
    count(*) FILTER (is_green) AS green_count, count(*) FILTER (NOT is_green) AS yellow_count,
    coalesce(sum(abs(miles)) FILTER (is_green), 0) AS green_miles,
    coalesce(sum(abs(miles)) FILTER (NOT is_green), 0) AS yellow_miles, green_count / count(*) AS green_share
FROM rides WHERE strftime(pickup, '%Y-%m') = '2018-11' AND pu_location IS NOT NULL GROUP BY week_start, city
"""
