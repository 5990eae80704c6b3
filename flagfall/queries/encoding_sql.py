"""The results of :mod:`flagfall.queries.encoding` in DuckDB's SQL, from queries over any ``{rows}``."""

from flagfall.queries.inputs_sql import GREEN_CTE, expand_template

_RANGE = """
    CASE WHEN # IS NULL THEN NULL WHEN min(#) OVER () = max(#) OVER () THEN 2
        ELSE (# > min(#) OVER () + 1 * ((max(#) OVER () - min(#) OVER ()) / 5))::INT
            + (# > min(#) OVER () + 2 * ((max(#) OVER () - min(#) OVER ()) / 5))::INT
            + (# > min(#) OVER () + 3 * ((max(#) OVER () - min(#) OVER ()) / 5))::INT
            + (# > min(#) OVER () + 4 * ((max(#) OVER () - min(#) OVER ()) / 5))::INT
    END AS #_range"""
RANGES = f"SELECT row_id, {expand_template(_RANGE, ['trip_distance', 'total_amount'])} FROM {{rows}}"

WEEKS = """
SELECT row_id, weekofyear(monday)::INT AS week_number,
    strftime(monday, '["%Y-%m-%d",') || strftime(monday + 6, '"%Y-%m-%d"]') AS date_range
FROM (SELECT row_id, date_trunc('week', lpep_pickup_datetime)::DATE AS monday FROM {rows})
"""

_INDICATOR_NAMES = expand_template(
    "replace(lower('#_' || #), ' ', '_')",
    ["payment_type", "rate_type", "trip_type", "vendor"],
)
CATEGORIES = f"""
SELECT row_id, CASE store_and_fwd_flag WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END AS store_and_fwd_flag,
    concat_ws('|', {_INDICATOR_NAMES}) AS indicators,
    (SELECT count(DISTINCT name)::INT FROM (SELECT unnest([{_INDICATOR_NAMES}]) AS name FROM {{rows}})) AS indicator_count
FROM {{rows}}
"""

LABELS = """
WITH book AS (
    SELECT place, (row_number() OVER (ORDER BY place) - 1)::INT AS code
    FROM (SELECT pu_location AS place FROM {rows} UNION SELECT do_location FROM {rows}) WHERE place IS NOT NULL
)
SELECT row_id, pu_location, do_location, a.code AS pu_location_labels, b.code AS do_location_labels
FROM {rows} LEFT JOIN book a ON a.place = pu_location LEFT JOIN book b ON b.place = do_location
"""

BIN_DISTANCE_AND_TOTAL = f"WITH {GREEN_CTE} FROM ({RANGES.format(rows='green')})"
WEEK_FEATURES = WEEKS.format(rows="green_trips")
ENCODE_CATEGORIES = CATEGORIES.format(rows="green_trips")
ENCODE_LOCATIONS = LABELS.format(rows="green_trips")
