"""Exact column statistics, overall or per group, computed from a frequency table. Nulls are ignored.

Spark's built-in ``median``, ``percentile`` and ``mode`` hold all of a group's distinct values in one task's
memory. These versions distribute even a single skewed group across the cluster.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from flagfall.functions.names import cols, quoted
from flagfall.operators.ordering import BEFORE, TOTAL, with_running_total
from flagfall.operators.statistics import Statistics
from flagfall.operators.tally import (
    OCCURRENCES,
    fits_single_partition,
    get_frequency_table_size,
)

RIDGE_PENALTY = 1e-6


def most_frequent(column: str) -> Column:
    """Build a mode aggregate that breaks ties by smallest value. Expects one row per non-null value."""
    return F.expr(f"min_by({quoted(column)}, struct(-{OCCURRENCES}, {quoted(column)}))")


def mode(counts: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``mode``, the most frequent value, breaking ties by smallest value."""
    return (
        _count_by_value(counts, column, by)
        .groupBy(cols(by))
        .agg(most_frequent("_x").alias("mode"))
    )


def median(counts: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``median``, averaging the two middle values when the count is even."""
    return quantiles(counts, column, {"median": 0.5}, by)


def quantiles(
    counts: DataFrame,
    column: str,
    fractions: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute one quantile column per named fraction q, interpolated at sorted position ``q * (n - 1)``."""

    def build_quantile_expr(fraction: float) -> str:
        position = f"({TOTAL} - 1) * {fraction}D"
        lower = f"min(if({BEFORE} + {OCCURRENCES} > floor({position}), _x, NULL))"
        upper = f"min(if({BEFORE} + {OCCURRENCES} > ceil({position}), _x, NULL))"
        weight = f"max({position} % 1)"
        return f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"

    cumulative_df = with_running_total(
        _count_by_value(counts, column, by),
        ["_x"],
        col(OCCURRENCES),
        by,
        get_frequency_table_size(counts),
    )
    return _aggregate(
        cumulative_df,
        by,
        **{name: build_quantile_expr(fraction) for name, fraction in fractions.items()},
    )


def mean(counts: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``value_count`` and ``mean`` of the non-null values."""
    values = _select_non_null(counts, by, _x=column)
    return _aggregate(
        values,
        by,
        value_count="coalesce(sum(_n), 0)",
        mean="sum(_n * double(_x)) / sum(_n)",
    )


def sigma_bounds(
    counts: DataFrame, column: str, sigmas: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``lower_bound`` and ``upper_bound`` as the mean minus and plus ``sigmas`` sample standard deviations.

    Also returns ``value_count`` and ``varies``, which is false for constant values even when floating-point error
    produces a nonzero variance.
    """
    margin = (
        f"{sigmas}D * sqrt(try_divide(sum(_n * _x_offset * _x_offset), sum(_n) - 1))"
    )
    return _aggregate(
        _centre_by_group(counts, by, _x=column),
        by,
        value_count="coalesce(sum(_n), 0)",
        lower_bound=f"max(_x_mean) - {margin}",
        upper_bound=f"max(_x_mean) + {margin}",
        varies="min(_x) < max(_x)",
    )


def least_squares(
    counts: DataFrame, y: str, x: str, by: Sequence[str] = ()
) -> DataFrame:
    """Regress ``y`` on ``x`` where both are non-null, returning ``pairs``, ``slope``, ``intercept`` and ``r_squared``.

    The fit is null if ``x`` has fewer than two distinct values, and ``r_squared`` is null if ``y`` is constant.
    """
    xx, xy, yy = (f"sum(_n * _{a}_offset * _{b}_offset)" for a, b in ("xx", "xy", "yy"))
    slope = f"try_divide({xy}, {xx})"

    def build_fit_expr(expr: str, if_constant_y: str) -> str:
        return f"CASE WHEN min(_x) < max(_x) THEN if(min(_y) < max(_y), {expr}, {if_constant_y}) END"

    return _aggregate(
        _centre_by_group(counts, by, _x=x, _y=y),
        by,
        pairs="coalesce(sum(_n), 0)",
        slope=build_fit_expr(slope, if_constant_y="0"),
        intercept=build_fit_expr(
            f"max(_y_mean) - {slope} * max(_x_mean)", if_constant_y="min(_y)"
        ),
        r_squared=build_fit_expr(
            f"{slope} * try_divide({xy}, {yy})", if_constant_y="NULL"
        ),
    )


def weighted_least_squares(
    counts: DataFrame, y: str, a: str, b: str, weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Fit weighted least squares of ``y`` on two columns, returning ``points``, ``base``, ``per_a`` and ``per_b``.

    A small ridge penalty keeps the fit defined when a predictor is constant or the two are collinear.
    """

    def weighted_avg(term: str) -> str:
        return f"(sum(_n * _w * {term}) / sum(_n * _w))"

    points = counts.select(*cols([*by, y, a, b, OCCURRENCES]), weight).toDF(
        *by, "_y", "_a", "_b", "_n", "_w"
    )
    means = {name: weighted_avg(name) for name in ("_y", "_a", "_b")}
    covariances = {
        f"_{u}{v}": f"{weighted_avg(f'_{u} * _{v}')} - {weighted_avg(f'_{u}')} * {weighted_avg(f'_{v}')} + {RIDGE_PENALTY if u == v else 0}D"
        for u, v in ("aa", "ab", "bb", "ay", "by")
    }
    fit_df = _aggregate(
        points, by, points="coalesce(sum(_n), 0)", **means, **covariances
    ).selectExpr(
        "*",
        "try_divide(_ay * _bb - _by * _ab, _aa * _bb - _ab * _ab) AS per_a",
        "try_divide(_by * _aa - _ay * _ab, _aa * _bb - _ab * _ab) AS per_b",
    )
    return fit_df.selectExpr(
        *map(quoted, by),
        "points",
        "_y - per_a * _a - per_b * _b AS base",
        "per_a",
        "per_b",
    )


def _aggregate(df: DataFrame, by: Sequence[str], /, **exprs: str) -> DataFrame:
    return df.groupBy(cols(by)).agg(
        *(F.expr(f"{expr} AS {quoted(name)}") for name, expr in exprs.items())
    )


def _select_non_null(counts: DataFrame, by: Sequence[str], **columns: str) -> DataFrame:
    """Select ``columns`` under their aliases and the frequency as ``_n``, dropping rows with a null in ``columns``."""
    select_exprs = (
        f"{quoted(column)} AS {alias}"
        for alias, column in {**columns, "_n": OCCURRENCES}.items()
    )
    return counts.selectExpr(*map(quoted, by), *select_exprs).dropna(
        subset=list(columns)
    )


def _count_by_value(counts: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    return _aggregate(
        _select_non_null(counts, by, _x=column), [*by, "_x"], **{OCCURRENCES: "sum(_n)"}
    )


def _centre_by_group(counts: DataFrame, by: Sequence[str], **columns: str) -> DataFrame:
    """Apply :func:`_select_non_null`, then add each column's group ``_mean`` and its ``_offset`` from that mean.

    Squaring offsets instead of raw values keeps the variance numerically stable when it is small relative to the mean.
    Means are computed with a window in the same job for a small frequency table, and precomputed for a large one.
    """
    values = _select_non_null(counts, by, **columns)
    sums = {alias: f"sum(_n * double({alias}))" for alias in columns}
    if fits_single_partition(counts):
        window = Window.partitionBy("_task", *cols(by))
        values = values.coalesce(1).withColumn("_task", spark_partition_id())
        means = {
            alias: F.expr(total).over(window) / F.sum("_n").over(window)
            for alias, total in sums.items()
        }
    else:
        mean_exprs = {alias: f"{total} / sum(_n)" for alias, total in sums.items()}
        means = Statistics().including(_aggregate(values, by, **mean_exprs), by)
        values = means.attach(values)
    with_means = values.withColumns(
        {f"{alias}_mean": means[alias] for alias in columns}
    )
    return with_means.selectExpr(
        "*", *(f"{alias} - {alias}_mean AS {alias}_offset" for alias in columns)
    )
