"""The results of :mod:`flagfall.queries.cleaning` in DuckDB's SQL.

Each step is a query over ``{rows}``, whose ``part`` column tells apart months that are cleaned separately.
"""

from flagfall.queries.inputs_sql import (
    GREEN_CTE,
    HAS_NEGATIVE,
    HAS_VALID_TOTAL,
    IN_MONTH,
    CSV_LINE_CTES,
    TRIP_COLUMNS,
    expand_template,
)
from flagfall.sources.schemas import GREEN_MEASURES

_AMOUNTS = [name for name in GREEN_MEASURES if name != "passenger_count"]
CORRECTED_VALUES = f"""REPLACE (
    {expand_template("abs(#) AS #", _AMOUNTS)},
    CASE abs(passenger_count) WHEN 333 THEN 3 ELSE abs(passenger_count) END AS passenger_count,
    CASE payment_type WHEN 'Uknown' THEN 'Unknown' ELSE payment_type END AS payment_type
)"""


def _mode_sql(column: str, condition: str = "true") -> str:
    return f"""(
        SELECT part, {column} AS v FROM {{learn}} WHERE {column} IS NOT NULL AND {condition} GROUP BY part, {column}
        QUALIFY row_number() OVER (PARTITION BY part ORDER BY count(*) DESC, {column}) = 1
    )"""


def _bounds_sql(
    column: str, num_stddevs: int, source: str = "{learn}", keys: str = "part"
) -> str:
    return f"""(
        SELECT {keys}, count({column}) AS n, count(DISTINCT {column}) > 1 AS varies, median({column}) AS middle,
            avg({column}) - {num_stddevs} * stddev_samp({column}) AS low,
            avg({column}) + {num_stddevs} * stddev_samp({column}) AS high
        FROM {source} GROUP BY ALL
    )"""


def _out_of_bounds_sql(value: str) -> str:
    return f"coalesce(b.varies AND ({value} < b.low OR {value} > b.high), false)"


def fare_regression_sql(source: str, keys: str = "part") -> str:
    """Build SQL that regresses fare on distance for each group in ``source`` with at least two distinct distances."""
    return f"""(
        SELECT {keys}, regr_slope(fare_amount, trip_distance) AS slope,
            regr_intercept(fare_amount, trip_distance) AS intercept
        FROM {source} WHERE fare_amount IS NOT NULL GROUP BY ALL HAVING count(DISTINCT trip_distance) > 1
    )"""


PREDICTION = "(l.slope * trip_distance + l.intercept)"
IS_FARE_OUTLIER = f"coalesce({PREDICTION} > 0 AND abs(fare_amount - {PREDICTION}) / {PREDICTION} > 0.8, false)"

# Each step computes its statistics from {learn}, which is usually the same table as {rows}.
_FILL = f"""
SELECT t.* REPLACE (
    coalesce(congestion_surcharge, 0) AS congestion_surcharge, coalesce(ehail_fee, 0) AS ehail_fee,
    coalesce(extra, b.middle, 0) AS extra, coalesce(t.payment_type, p.v) AS payment_type,
    coalesce(passenger_count, c.v) AS passenger_count, coalesce(store_and_fwd_flag, f.v) AS store_and_fwd_flag
), false AS is_outlier
FROM {{rows}} t
LEFT JOIN {_bounds_sql("extra", 0, keys="part, payment_type, rate_type")} b USING (part, payment_type, rate_type)
LEFT JOIN {_mode_sql("payment_type")} p USING (part)
LEFT JOIN {_mode_sql("passenger_count")} c USING (part)
LEFT JOIN {_mode_sql("store_and_fwd_flag")} f USING (part)
"""

_PASSENGERS = f"""
WITH b AS {_bounds_sql("passenger_count", 4)}, m AS (
    SELECT part, median(passenger_count) AS v FROM {{learn}} JOIN b USING (part)
    WHERE passenger_count > low AND passenger_count < high GROUP BY ALL
)
SELECT t.* REPLACE (if({_out_of_bounds_sql("passenger_count")}, m.v, passenger_count) AS passenger_count),
    {_out_of_bounds_sql("t.passenger_count")} AS is_outlier
FROM {{rows}} t LEFT JOIN b USING (part) LEFT JOIN m USING (part)
"""

_MTA_TAX = f"""
WITH m AS (SELECT part, median(mta_tax) AS v FROM {{learn}} GROUP BY ALL),
b AS {_bounds_sql("mta_tax", 4, "(FROM {learn} JOIN m USING (part) WHERE mta_tax <> v)")}
SELECT t.* REPLACE (if({_out_of_bounds_sql("mta_tax")} AND mta_tax <> m.v, m.v, mta_tax) AS mta_tax),
    {_out_of_bounds_sql("t.mta_tax")} AND t.mta_tax <> m.v AS is_outlier
FROM {{rows}} t LEFT JOIN b USING (part) LEFT JOIN m USING (part)
"""

_EXTRA = f"""
SELECT t.* REPLACE (if({_out_of_bounds_sql("extra")}, b.middle, extra) AS extra), {_out_of_bounds_sql("t.extra")} AS is_outlier
FROM {{rows}} t
LEFT JOIN {_bounds_sql("extra", 3, keys="part, payment_type, rate_type")} b USING (part, payment_type, rate_type)
"""

_TIPS = f"""
WITH b AS {_bounds_sql("tip_amount", 3)}, m AS (
    SELECT part, payment_type, round_even(avg(tip_amount) * 10, 0) / 10 AS v
    FROM {{learn}} JOIN b USING (part) WHERE NOT {_out_of_bounds_sql("tip_amount")} GROUP BY ALL
)
SELECT t.* REPLACE (if({_out_of_bounds_sql("tip_amount")} OR (tip_amount IS NULL AND b.n > 1), m.v, tip_amount) AS tip_amount),
    {_out_of_bounds_sql("t.tip_amount")} AS is_outlier
FROM {{rows}} t LEFT JOIN b USING (part) LEFT JOIN m USING (part, payment_type)
"""

_TOLLS = f"""
SELECT t.* REPLACE (if({_out_of_bounds_sql("nullif(tolls_amount, 0)")}, m.v, tolls_amount) AS tolls_amount),
    {_out_of_bounds_sql("nullif(t.tolls_amount, 0)")} AS is_outlier
FROM {{rows}} t
LEFT JOIN {_bounds_sql("nullif(tolls_amount, 0)", 3)} b USING (part)
LEFT JOIN {_mode_sql("tolls_amount", "tolls_amount <> 0")} m USING (part)
"""

_DISTANCES = f"""
WITH b AS {_bounds_sql("trip_distance", 5)}, m AS (
    SELECT part, round_even(avg(trip_distance) * 100, 0) / 100 AS v
    FROM {{learn}} JOIN b USING (part) WHERE trip_distance BETWEEN low AND high GROUP BY ALL
)
SELECT t.* REPLACE (if({_out_of_bounds_sql("trip_distance")}, m.v, trip_distance) AS trip_distance),
    {_out_of_bounds_sql("t.trip_distance")} AS is_outlier
FROM {{rows}} t LEFT JOIN b USING (part) LEFT JOIN m USING (part)
"""

_FARES = f"""
WITH l AS {fare_regression_sql("{learn}")}, again AS {fare_regression_sql(f"(FROM {{learn}} JOIN l USING (part) WHERE NOT {IS_FARE_OUTLIER})")}
SELECT t.* REPLACE (
    if({IS_FARE_OUTLIER} AND again.slope IS NOT NULL,
        round_even((again.slope * trip_distance + again.intercept) * 100, 0) / 100, fare_amount) AS fare_amount
), {IS_FARE_OUTLIER} AS is_outlier
FROM {{rows}} t LEFT JOIN l USING (part) LEFT JOIN again USING (part)
"""

_STEPS = (_FILL, _PASSENGERS, _MTA_TAX, _EXTRA, _TIPS, _TOLLS, _DISTANCES, _FARES)
_NEW_TOTAL = """REPLACE (fare_amount + extra + mta_tax + tip_amount + tolls_amount + ehail_fee
    + improvement_surcharge + congestion_surcharge AS total_amount)"""


def _build_step_ctes(prefix: str, fit_prefix: str) -> str:
    """Chain CTEs ``<prefix>_1`` to ``<prefix>_8`` from ``<prefix>_0``, with statistics from ``<fit_prefix>_N``."""
    steps = (
        step.format(rows=f"{prefix}_{i}", learn=f"{fit_prefix}_{i}")
        for i, step in enumerate(_STEPS)
    )
    return ", ".join(
        f"{prefix}_{i} AS MATERIALIZED (SELECT * EXCLUDE (is_outlier) FROM ({step}))"
        for i, step in enumerate(steps, 1)
    )


def build_cleaning_ctes(source: str) -> str:
    """Build the CTEs from ``step_0`` (the corrected trips) to ``cleaned``.

    The ``source`` query must return ``row_id``, the trip columns and the month as ``part``.
    """
    return f"""
    step_0 AS MATERIALIZED (
        SELECT * {CORRECTED_VALUES}
        FROM (FROM ({source}) QUALIFY row_number() OVER (PARTITION BY part, {TRIP_COLUMNS} ORDER BY row_id) = 1)
        WHERE strftime(lpep_pickup_datetime, '%Y-%m') = part
    ), {_build_step_ctes("step", "step")}, cleaned AS MATERIALIZED (SELECT * {_NEW_TOTAL} FROM step_8)"""


def _build_single_step_query(step: str, columns: str) -> str:
    step_sql = step.format(rows="raw", learn="raw")
    return f"WITH {GREEN_CTE}, raw AS (SELECT *, '' AS part FROM green) SELECT row_id, {columns} FROM ({step_sql})"


CLEANED_CTES = (
    f"""{GREEN_CTE}, {build_cleaning_ctes("SELECT *, '2018-11' AS part FROM green")}"""
)

GREEN_CORRECT_TRIPS = f"WITH {CLEANED_CTES} SELECT row_id, {TRIP_COLUMNS} FROM step_0"
GREEN_CLEAN_TRIPS = f"WITH {CLEANED_CTES} SELECT row_id, {TRIP_COLUMNS} FROM cleaned"

_FILLED_COLUMNS = (
    "congestion_surcharge",
    "ehail_fee",
    "extra",
    "payment_type",
    "passenger_count",
    "store_and_fwd_flag",
)
FILL_MISSING_VALUES = _build_single_step_query(_FILL, ", ".join(_FILLED_COLUMNS))
REPAIR_PASSENGER_COUNTS = _build_single_step_query(
    _PASSENGERS, "passenger_count, is_outlier"
)
REPAIR_MTA_TAX = _build_single_step_query(_MTA_TAX, "mta_tax, is_outlier")
REPAIR_EXTRA = _build_single_step_query(_EXTRA, "extra, is_outlier")
REPAIR_TIPS = _build_single_step_query(_TIPS, "tip_amount, is_outlier")
REPAIR_TOLLS = _build_single_step_query(_TOLLS, "tolls_amount, is_outlier")
REPAIR_DISTANCES = _build_single_step_query(_DISTANCES, "trip_distance, is_outlier")
REPAIR_FARES = _build_single_step_query(_FARES, "fare_amount, is_outlier")

CLEAN_WITH_SAVED_RULES = f"""
WITH {CLEANED_CTES}, {CSV_LINE_CTES}, later_0 AS (SELECT * {CORRECTED_VALUES}, '2018-11' AS part FROM readable),
{_build_step_ctes("later", "step")}
SELECT line_id, store_and_fwd_flag, payment_type, {", ".join(GREEN_MEASURES)}
FROM (SELECT * {_NEW_TOTAL} FROM later_8)
"""

_CHECKS = f"""(
    UNPIVOT (
        SELECT count(*) AS "rows", count(*) - count(DISTINCT row({TRIP_COLUMNS})) AS repeated,
            count(*) FILTER ({HAS_NEGATIVE}) AS negative,
            count(*) FILTER (payment_type = 'Uknown') AS misspelt_payment,
            count(*) FILTER ({IN_MONTH} IS NOT TRUE) AS outside_month,
            count(*) FILTER (passenger_count = 333) AS passengers_333,
            count(*) FILTER (NOT {HAS_VALID_TOTAL}) AS wrong_total,
            {expand_template("count(*) - count(#) AS null_#", _FILLED_COLUMNS)}
        FROM {{rows}}
    ) ON COLUMNS(*) INTO NAME check_name VALUE found
)"""
GREEN_CLEANING_CHECKS = f"""
WITH {CLEANED_CTES}
SELECT check_name, r.found AS raw_count, c.found AS clean_count
FROM {_CHECKS.format(rows="green")} r JOIN {_CHECKS.format(rows="cleaned")} c USING (check_name)
"""

_IMPACT = """
    SELECT '#' AS column_name, count(new.#) FILTER (old.# IS NULL) AS filled,
        count(old.#) FILTER (old.# IS DISTINCT FROM new.#) AS replaced,
        coalesce(sum(old.#), 0) AS sum_before, coalesce(sum(new.#), 0) AS sum_after
    FROM step_0 old JOIN cleaned new USING (row_id)
"""
CLEANING_IMPACT = (
    f"WITH {CLEANED_CTES} {expand_template(_IMPACT, GREEN_MEASURES, 'UNION ALL')}"
)
