"""The results of :mod:`flagfall.queries.exploration` in DuckDB's SQL."""

from flagfall.queries.inputs_sql import GREEN_CTE, expand_template
from flagfall.sources.schemas import GREEN_MEASURES, GREEN_TRIP, TEXT, TIME

_TEXT_COLUMNS = [field.name for field in GREEN_TRIP if field.dataType == TEXT]
_TIMESTAMP_COLUMNS = [field.name for field in GREEN_TRIP if field.dataType == TIME]
_UNION_BY_NAME = " UNION ALL BY NAME "

_NULL_STATS = "'#' AS column_name, count(*) AS row_count, count(#) AS non_null, 100 * avg((# IS NULL)::INT) AS missing_pct"
_MODE = "FROM green WHERE # IS NOT NULL GROUP BY # ORDER BY count(*) DESC, # LIMIT 1"
_TIMESTAMP_PROFILE = f"SELECT 'timestamp_ntz' AS column_type, {_NULL_STATS} FROM green"
_TEXT_PROFILE = f"""
    SELECT 'string' AS column_type, {_NULL_STATS}, count(DISTINCT #) AS distinct_values,
        (SELECT # {_MODE}) AS top_value, (SELECT count(*) {_MODE}) AS top_count
    FROM green"""
_NUMERIC_PROFILE = f"""
    SELECT 'double' AS column_type, {_NULL_STATS}, avg(#) AS mean, stddev_samp(#) AS std, min(#) AS min_value,
        quantile_cont(#, 0.25) AS q25, quantile_cont(#, 0.5) AS q50, quantile_cont(#, 0.75) AS q75,
        max(#) AS max_value, CASE WHEN count(#) > 2 THEN if(min(#) = max(#), 0, skewness(#)) END AS skewness
    FROM green"""
GREEN_EXPLORATION_REPORT = f"""
WITH {GREEN_CTE}
SELECT column_name, column_type, row_count, non_null, missing_pct, distinct_values, top_value, top_count,
    mean, std, min_value, q25, q50, q75, max_value, skewness
FROM (
    {expand_template(_TIMESTAMP_PROFILE, _TIMESTAMP_COLUMNS, _UNION_BY_NAME)} {_UNION_BY_NAME} {expand_template(_TEXT_PROFILE, _TEXT_COLUMNS, _UNION_BY_NAME)}
    {_UNION_BY_NAME} {expand_template(_NUMERIC_PROFILE, GREEN_MEASURES, _UNION_BY_NAME)}
)
"""

PREVIEW_TRIPS = f"""
SELECT row_id, {", ".join(_TIMESTAMP_COLUMNS + _TEXT_COLUMNS)}, count(*) OVER () AS total_rows FROM green_trips ORDER BY row_id LIMIT 20
"""

CORRELATION_MATRIX = f"""
WITH {GREEN_CTE}, measures AS (SELECT unnest([{expand_template("'#'", GREEN_MEASURES)}]) AS name),
cells AS ({expand_template("SELECT row_id, '#' AS name, # AS v FROM green WHERE # IS NOT NULL", GREEN_MEASURES, " UNION ALL ")}),
found AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS pairs,
        CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS r
    FROM cells a JOIN cells b USING (row_id) GROUP BY ALL
)
SELECT column_a, column_b, coalesce(pairs, 0) AS pairs, if(abs(r) < 1e-9, 0, r) AS correlation
FROM (SELECT name AS column_a, unnest((SELECT list(name) FROM measures)) AS column_b FROM measures)
LEFT JOIN found USING (column_a, column_b)
"""

_VALUE_COUNTS = "SELECT '#' AS column_name, # AS {slot}, count(*) AS occurrences FROM green GROUP BY #"
_COUNTS_CTE = f"""counts AS (
    {expand_template(_VALUE_COUNTS.format(slot="text_value"), _TEXT_COLUMNS, _UNION_BY_NAME)} {_UNION_BY_NAME}
    {expand_template(_VALUE_COUNTS.format(slot="number_value"), GREEN_MEASURES, _UNION_BY_NAME)} {_UNION_BY_NAME}
    {expand_template(_VALUE_COUNTS.format(slot="time_value"), _TIMESTAMP_COLUMNS, _UNION_BY_NAME)}
)"""

COLUMN_MODES = f"""
WITH {GREEN_CTE}, {_COUNTS_CTE}
SELECT column_name, text_value, number_value, time_value, occurrences FROM counts
WHERE text_value IS NOT NULL OR number_value IS NOT NULL OR time_value IS NOT NULL
QUALIFY rank() OVER (PARTITION BY column_name ORDER BY occurrences DESC) = 1
"""

SMALL_DOMAINS = f"""
WITH {GREEN_CTE}, {_COUNTS_CTE}
SELECT column_name, text_value, number_value, time_value, count(*) OVER (PARTITION BY column_name)::INT AS domain_size
FROM counts QUALIFY domain_size < 10
"""

CATEGORY_COUNTS = f"""
WITH {GREEN_CTE}, {_COUNTS_CTE}
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY occurrences DESC, text_value, number_value)::INT AS position,
    text_value, number_value, occurrences AS trip_count
FROM counts
WHERE column_name IN ('payment_type', 'trip_type', 'rate_type', 'passenger_count')
    AND (text_value IS NOT NULL OR number_value IS NOT NULL)
"""

EHAIL_FEES_BY_VENDOR = f"""
WITH {GREEN_CTE}
SELECT vendor, ehail_fee, count(*) AS trip_count FROM green
WHERE vendor IS NOT NULL AND ehail_fee IS NOT NULL GROUP BY ALL
"""

EXTRA_BY_PAYMENT_AND_RATE = f"""
WITH {GREEN_CTE}
SELECT payment_type, rate_type, count(*) AS trip_count, count(*) - count(extra) AS missing,
    coalesce(sum(extra), 0) AS extra_sum, median(extra) AS extra_median
FROM green WHERE payment_type IS NOT NULL AND rate_type IS NOT NULL GROUP BY ALL
"""

_MEAN_FARE = """
    SELECT '#' AS column_name, # AS category, avg(fare_amount) AS mean_fare FROM green WHERE # IS NOT NULL GROUP BY #
"""
MEAN_FARE_BY_CATEGORY = f"WITH {GREEN_CTE} {expand_template(_MEAN_FARE, ['trip_type', 'vendor'], 'UNION ALL')}"

_BINNED_CTE = """binned AS (
    SELECT 'fare_amount' AS column_name, 5 AS k, fare_amount AS v FROM green WHERE fare_amount IS NOT NULL
    UNION ALL SELECT 'trip_distance', 7, trip_distance FROM green WHERE trip_distance IS NOT NULL
)"""

FREQUENCY_CLASSES = f"""
WITH {GREEN_CTE}, {_BINNED_CTE}, spans AS (
    SELECT column_name, k, min(v) AS low, (max(v) - min(v) + 1) / k AS width FROM binned GROUP BY column_name, k
), classes AS (
    SELECT column_name, i::INT AS class_no, low + (i - 1) * width AS lower_edge, low + i * width AS upper_edge
    FROM (SELECT *, unnest(range(1, k)) AS i FROM spans)
)
SELECT column_name, class_no, lower_edge, upper_edge, count(*) FILTER (v > lower_edge AND v <= upper_edge) AS trip_count
FROM classes JOIN binned USING (column_name) GROUP BY ALL
"""

FARE_AND_DISTANCE_HISTOGRAMS = f"""
WITH {GREEN_CTE}, {_BINNED_CTE}, spans AS (
    SELECT column_name, k, min(v) - if(min(v) = max(v), 0.5, 0) AS low, max(v) + if(min(v) = max(v), 0.5, 0) AS high
    FROM binned GROUP BY column_name, k
), bins AS (
    SELECT column_name, i::INT AS bin_no, low + (i - 1) * ((high - low) / k) AS lower_edge,
        if(i = k, high, low + i * ((high - low) / k)) AS upper_edge
    FROM (SELECT *, unnest(range(1, k + 1)) AS i FROM spans)
)
SELECT column_name, bin_no, lower_edge, upper_edge,
    count(*) FILTER (v >= lower_edge AND (v < upper_edge OR bin_no = k)) AS trip_count
FROM bins JOIN binned USING (column_name) GROUP BY ALL
"""
