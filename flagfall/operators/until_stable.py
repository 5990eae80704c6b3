"""Outlier detection iterated to convergence, since extreme outliers widen the bounds and mask smaller ones.

The input is scanned once to build a frequency table. A few scalars determine which rows are excluded, so every
iteration filters that same frequency table and the query plan does not grow.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flagfall.functions.names import col
from flagfall.operators.outliers import RegressionResidualDetector, SigmaDetector
from flagfall.operators.tally import (
    weighted_count_if,
    build_frequency_tables,
    build_frequency_table,
)
from flagfall.runtime.concurrency import run_concurrently
from flagfall.runtime.literal import create_literal_df


def fit_bounds_iteratively(
    df: DataFrame, detectors: Sequence[SigmaDetector], max_iterations: int
) -> DataFrame:
    """Sigma-clip each detector's column, refitting the bounds on the remaining values at every iteration.

    Returns one row per column with the iteration count, whether it converged (the last iteration removed
    nothing), the last iteration's bounds, and the counts of values kept and removed.
    """
    tables = build_frequency_tables(df, [detector.inputs for detector in detectors])
    tasks = (
        partial(_run_sigma_clipping, counts, detector, max_iterations)
        for counts, detector in zip(tables, detectors)
    )
    schema = (
        "column_name string, rounds int, converged boolean, lower_bound double, upper_bound double, "
        "kept bigint, removed bigint"
    )
    return create_literal_df(
        df.sparkSession, run_concurrently(df.sparkSession, *tasks), schema
    )


def fit_regression_iteratively(
    df: DataFrame, detector: RegressionResidualDetector, max_iterations: int
) -> DataFrame:
    """Refit the regression on the inliers and reclassify all rows until no outlier flag changes.

    Returns one row per iteration with its coefficients and the counts of rows ``flagged`` and flags ``changed``.
    """
    counts = build_frequency_table(df, detector.inputs)
    is_flagged = lit(False)
    history = []
    for iteration in range(1, max_iterations + 1):
        stats = detector.learn(counts.filter(~is_flagged))
        if stats.constants["slope"] is None:
            break
        is_flagged, was_flagged = detector.is_outlier(stats), is_flagged
        flagged_count, changed_count = counts.agg(
            weighted_count_if(is_flagged), weighted_count_if(is_flagged != was_flagged)
        ).first()
        history.append(
            (
                iteration,
                stats.constants["slope"],
                stats.constants["intercept"],
                flagged_count,
                changed_count,
            )
        )
        if not changed_count:
            break
    schema = (
        "round_no int, slope double, intercept double, flagged bigint, changed bigint"
    )
    return create_literal_df(df.sparkSession, history, schema)


def _run_sigma_clipping(
    counts: DataFrame, detector: SigmaDetector, max_iterations: int
) -> tuple:
    value = col(detector.column)
    lower = -math.inf
    upper = math.inf
    total_removed = 0
    inlier_stats = detector.learn(counts).constants
    for iteration in range(1, max_iterations + 1):
        previous_stats = inlier_stats
        if previous_stats["varies"]:
            lower = max(lower, previous_stats["lower_bound"])
            upper = min(upper, previous_stats["upper_bound"])
            inlier_stats = detector.learn(
                counts.filter(value.between(lower, upper))
            ).constants
        removed_count = previous_stats["value_count"] - inlier_stats["value_count"]
        total_removed += removed_count
        if not removed_count:
            break
    bounds = previous_stats["lower_bound"], previous_stats["upper_bound"]
    return (
        detector.column,
        iteration,
        not removed_count,
        *bounds,
        inlier_stats["value_count"],
        total_removed,
    )
