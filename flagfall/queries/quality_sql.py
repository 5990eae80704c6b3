"""The results of :mod:`flagfall.queries.quality` in DuckDB's SQL, apart from the two that iterate."""

from flagfall.queries.cleaning_sql import (
    IS_FARE_OUTLIER,
    REPAIR_EXTRA,
    REPAIR_TIPS,
    fare_regression_sql,
)
from flagfall.queries.inputs_sql import (
    GREEN_CTE,
    HAS_NEGATIVE,
    HAS_VALID_TOTAL,
    IN_MONTH,
)

NEGATIVE_TRIPS = f"WITH {GREEN_CTE} FROM green WHERE {HAS_NEGATIVE}"
TRIPS_OUTSIDE_MONTH = f"WITH {GREEN_CTE} FROM green WHERE {IN_MONTH} IS NOT TRUE"

TOTAL_RECONCILIATION = f"""
WITH {GREEN_CTE} SELECT count(*) FILTER ({HAS_VALID_TOTAL}) AS correct, count(*) - correct AS incorrect FROM green
"""

OUTLIER_BOUNDS = f"""
WITH {GREEN_CTE}, taken AS (
    SELECT 'passenger_count' AS column_name, passenger_count AS v FROM green
    UNION ALL SELECT 'tip_amount', tip_amount FROM green
    UNION ALL SELECT 'trip_distance', trip_distance FROM green
    UNION ALL SELECT 'tolls_amount', tolls_amount FROM green WHERE tolls_amount <> 0
    UNION ALL SELECT 'mta_tax', mta_tax FROM green WHERE mta_tax <> (SELECT median(mta_tax) FROM green)
), bounds AS (
    SELECT column_name, count(v) AS value_count, avg(v) - k * stddev_samp(v) AS lower_bound,
        avg(v) + k * stddev_samp(v) AS upper_bound
    FROM (VALUES ('passenger_count', 4), ('tip_amount', 3), ('trip_distance', 5), ('tolls_amount', 3), ('mta_tax', 4))
        tests(column_name, k)
    LEFT JOIN taken USING (column_name) GROUP BY column_name, k
)
SELECT column_name, value_count, lower_bound, upper_bound,
    if(count(DISTINCT v) > 1, count(*) FILTER (v < lower_bound OR v > upper_bound), 0) AS outliers
FROM bounds LEFT JOIN taken USING (column_name) GROUP BY ALL
"""

EXTRA_OUTLIERS_BY_GROUP = f"""
SELECT rate_type, payment_type, count(*) FILTER (is_outlier) AS outliers, count(*) AS trip_count,
    100 * outliers / trip_count AS outlier_pct
FROM green_trips JOIN ({REPAIR_EXTRA}) USING (row_id) GROUP BY rate_type, payment_type HAVING outliers > 0
"""

TRIMMED_TIP_BY_PAYMENT = f"""
WITH {GREEN_CTE}
SELECT payment_type, count(*) AS tips, avg(green.tip_amount) AS mean_tip
FROM green JOIN ({REPAIR_TIPS}) USING (row_id)
WHERE NOT is_outlier AND payment_type IS NOT NULL AND green.tip_amount IS NOT NULL
    AND (SELECT count(tip_amount) FROM green) > 1
GROUP BY ALL
"""

FARE_DISTANCE_LINE = f"""
WITH {GREEN_CTE}
SELECT count(fare_amount + trip_distance) AS pairs, min(slope) AS slope, min(intercept) AS intercept,
    count(*) FILTER ({IS_FARE_OUTLIER}) AS outliers, 100 * outliers / nullif(count(*), 0) AS outlier_pct
FROM green LEFT JOIN {fare_regression_sql("green", keys="true")} l ON true
"""

ABSOLUTE_FARES_CTE = """fares AS (
    SELECT * REPLACE (abs(trip_distance) AS trip_distance, abs(fare_amount) AS fare_amount)
    FROM green WHERE trip_distance IS NOT NULL AND fare_amount IS NOT NULL
)"""

FARE_LINES_BY_RATE_TYPE = f"""
WITH {GREEN_CTE}, {ABSOLUTE_FARES_CTE}
SELECT rate_type, count(*) AS pairs, slope, intercept,
    CASE WHEN slope IS NOT NULL AND count(DISTINCT fare_amount) > 1 THEN corr(fare_amount, trip_distance) ** 2 END
        AS r_squared
FROM fares LEFT JOIN {fare_regression_sql("fares", keys="rate_type")} USING (rate_type)
WHERE rate_type IS NOT NULL GROUP BY rate_type, slope, intercept
"""
