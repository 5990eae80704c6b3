"""Test data profiling against pandas, and iterative outlier detection against a NumPy reference implementation."""

import numpy as np
import pandas as pd
import pytest

from flagfall.operators import binning, profile
from flagfall.operators.outliers import RegressionResidualDetector, SigmaDetector
from flagfall.operators.until_stable import (
    fit_bounds_iteratively,
    fit_regression_iteratively,
)
from flagfall.plans import exploration
from flagfall.queries import quality
from flagfall.runtime.literal import create_literal_df
from flagfall.runtime.scratch import checkpoint
from flagfall.sources.schemas import GREEN_COLUMNS, GREEN_MEASURES
from flagfall.sources.tables import read_table, table_path
from tests.catalogue import discover_queries
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows

DATA_DIRS = ["medium_dir", "awkward_dir", "uniform_dir", "empty_dir"]


def test_summary_statistics_and_correlations_match_pandas(spark, awkward_dir):
    trips_df = read_table(spark, awkward_dir, "green_trips")
    measures = pd.read_parquet(table_path(awkward_dir, "green_trips"))[
        list(GREEN_MEASURES)
    ]
    report_df = exploration.describe_columns(
        checkpoint(profile.value_counts(trips_df, GREEN_COLUMNS)).frame
    )
    actual = report_df.toPandas().set_index("column_name").loc[measures.columns]
    columns = ["non_null", "mean", "std", "min_value", "q25", "q50", "q75", "max_value"]
    np.testing.assert_allclose(actual[columns], measures.describe().T, atol=1e-9)
    np.testing.assert_allclose(actual["skewness"], measures.skew(), atol=1e-9)

    pairs = profile.correlations(trips_df, GREEN_MEASURES).toPandas()
    matrix = pairs.pivot(index="column_a", columns="column_b", values="correlation")
    np.testing.assert_allclose(
        matrix.loc[measures.columns, measures.columns], measures.corr(), atol=1e-9
    )


def test_correlations_use_only_pairwise_complete_rows(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 50, 300).astype(float)
    y = x + rng.normal(0, 10, len(x))
    # x has a large offset, and an extreme value where y is null. The third column varies only where x is null.
    rows = [(1e9 + a, b, 0.1 if i % 3 else None) for i, (a, b) in enumerate(zip(x, y))]
    df = create_literal_df(
        spark,
        [*rows, (1e30, None, None), (None, 1.0, 7.0)],
        "x double, `n.y` double, a double",
    )
    actual = {
        row[:2]: row[2:]
        for row in profile.correlations(df.repartition(5), df.columns).collect()
    }
    assert (
        actual["x", "n.y"]
        == actual["n.y", "x"]
        == (300, pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-8))
    )
    assert actual["x", "a"] == (200, None) and actual["a", "a"] == (201, 1.0)
    assert collect_rows(profile.correlations(df, ["x"])) == [("x", "x", 301, 1.0)]


def test_exploration_writes_all_reports(spark, awkward_dir, tmp_path):
    reports = exploration.explore(
        read_table(spark, awkward_dir, "green_trips"), str(tmp_path)
    )
    sql_by_name = {name: sql for name, _, sql in discover_queries()}
    sql_by_name["columns"] = sql_by_name["green_exploration_report"]
    assert len(reports) == 11
    for name, dataset in reports.items():
        assert_matches_sql(dataset.read(), sql_by_name[name], awkward_dir)


def test_frequency_classes_exclude_endpoints_and_histograms_include_all_values(spark):
    df = spark.range(10)
    assert [
        row.row_count for row in binning.frequency_classes(df, {"id": 5}).collect()
    ] == [2, 2, 2, 2]
    assert [row.row_count for row in binning.histograms(df, {"id": 5}).collect()] == [
        2,
        2,
        2,
        2,
        2,
    ]


def test_high_cardinality_columns_are_excluded_early(spark):
    df = spark.range(5_000).selectExpr("id", "nullif(id % 9, 0) AS few")
    assert profile.find_low_cardinality_columns(df, df.columns, 10) == ["few"]
    assert profile.small_domains(profile.value_counts(df, []), 10).count() == 0


def reference_sigma_clip(name, values, sigmas, max_iterations):
    inliers = values = values[~np.isnan(values)]
    for iteration in range(1, max_iterations + 1):
        prev_inliers, lower, upper = inliers, None, None
        if len(inliers) > 1:
            lower, upper = (
                float(inliers.mean() + sign * sigmas * inliers.std(ddof=1))
                for sign in (-1, 1)
            )
        if len(set(inliers)) > 1:
            inliers = inliers[(inliers >= lower) & (inliers <= upper)]
        if len(inliers) == len(prev_inliers):
            break
    return (
        name,
        iteration,
        len(inliers) == len(prev_inliers),
        lower,
        upper,
        len(inliers),
        len(values) - len(inliers),
    )


def reference_refit(x, y, max_iterations):
    is_outlier = np.zeros(len(x), dtype=bool)
    history = []
    while len(history) < max_iterations and len(set(x[~is_outlier])) > 1:
        x_mean = x[~is_outlier].mean()
        slope, y_at_mean = np.polyfit(
            x[~is_outlier] - x_mean, y[~is_outlier], 1
        ).tolist()
        predicted = slope * (x - x_mean) + y_at_mean
        is_outlier, was_outlier = (predicted > 0) & (
            abs(y - predicted) > 0.8 * predicted
        ), is_outlier
        intercept = float(y_at_mean - slope * x_mean)
        history.append(
            (
                len(history) + 1,
                slope,
                intercept,
                is_outlier.sum(),
                (is_outlier != was_outlier).sum(),
            )
        )
        if (is_outlier == was_outlier).all():
            break
    return history


@pytest.mark.parametrize("data", DATA_DIRS)
def test_iterative_outlier_detection_matches_numpy(spark, request, data):
    data_dir = request.getfixturevalue(data)
    trips = pd.read_parquet(table_path(data_dir, "green_trips"))
    thresholds = {"passenger_count": 4, "tip_amount": 3, "trip_distance": 5}
    expected = [
        reference_sigma_clip(name, trips[name].to_numpy(), sigmas, 20)
        for name, sigmas in thresholds.items()
    ]
    assert_same_rows(
        collect_rows(quality.outlier_bounds_until_stable(spark, data_dir)), expected
    )

    x, y = trips[["trip_distance", "fare_amount"]].dropna().abs().to_numpy().T
    assert_same_rows(
        collect_rows(quality.fare_line_until_stable(spark, data_dir)),
        reference_refit(x, y, 10),
    )


@pytest.mark.parametrize("limit", [2, 20])
def test_sigma_clipping_is_numerically_stable_and_respects_iteration_limit(
    spark, limit
):
    values = np.append(
        np.random.default_rng(0).normal(1e6, 0.01, 200), [1e18, 1e14, 1e10]
    )
    df = create_literal_df(spark, [(value,) for value in values.tolist()], "v double")
    assert_same_rows(
        collect_rows(fit_bounds_iteratively(df, [SigmaDetector("v", 3)], limit)),
        [reference_sigma_clip("v", values, 3, limit)],
    )


def test_refitting_stops_when_one_distinct_predictor_value_remains(spark):
    df = create_literal_df(
        spark, [(1.0, 10.0), (1.0, 10.0), (2.0, 0.0), (2.0, 40.0)], "x double, y double"
    )
    assert_same_rows(
        collect_rows(
            fit_regression_iteratively(
                df, RegressionResidualDetector("y", "x", 0.8), 10
            )
        ),
        [(1, 10.0, 0.0, 2, 2)],
    )
