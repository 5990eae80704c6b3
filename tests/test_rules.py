"""Test imputation, outlier repair and encoding rules against hand-computed results."""

import pytest
from pyspark.sql.functions import col

from flagfall.operators import encode
from flagfall.operators.binning import EqualWidthBins
from flagfall.operators.impute import FillGroupMedian, FillMode
from flagfall.operators.outliers import (
    RegressionResidualDetector,
    SigmaDetector,
    NonMedianSigmaDetector,
    NonZeroSigmaDetector,
)
from flagfall.operators.repair import (
    ReplaceWithInlierMean,
    ReplaceWithInlierMedian,
    ReplaceWithMedian,
    ReplaceWithMode,
    ReplaceWithInlierRegression,
)
from flagfall.operators.rules import apply_rules, fit_rules, get_required_rules
from flagfall.operators.statistics import Statistics
from flagfall.plans import green_cleaning
from flagfall.runtime.literal import create_literal_df
from flagfall.sources.saved_rules import load_rules, save_rules
from flagfall.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def outcome(spark):
    """Return a function that fits and applies a rule to the given rows and collects its output in input order."""

    def fit_and_apply(rule, rows, schema="v double"):
        indexed_rows = [
            (i, *row) if isinstance(row, tuple) else (i, row)
            for i, row in enumerate(rows)
        ]
        df = create_literal_df(spark, indexed_rows, f"i int, {schema}")
        return [
            row[rule.output] for row in rule.fit(df).apply(df).orderBy("i").collect()
        ]

    return fit_and_apply


def test_group_median_imputation_falls_back_to_zero(outcome):
    rows = [("a", 1.0), ("a", 2.0), ("a", None), ("b", None), (None, 9.0), (None, None)]
    assert outcome(FillGroupMedian("v", by=("g",)), rows, "g string, v double") == [
        1,
        2,
        1.5,
        0,
        9,
        0,
    ]


def test_mode_imputation_ignores_nulls_and_breaks_ties_by_smallest_value(outcome):
    assert outcome(FillMode("v"), [*"babac", None, None, None], "v string") == [
        *"babacaaa"
    ]
    assert outcome(FillMode("v"), [None, None], "v string") == [None, None]


def test_replaces_outlier_with_inlier_median(outcome):
    inliers = [1.0, 2.0] * 15
    assert outcome(
        ReplaceWithInlierMedian(SigmaDetector("v", 4)), [*inliers, 333.0, None]
    ) == [*inliers, 1.5, None]


def test_replaces_outlier_with_rounded_inlier_mean(outcome):
    inliers = [0.0, 0.25] * 20
    assert outcome(
        ReplaceWithInlierMean(SigmaDetector("v", 5), places=2), [*inliers, 900.0, None]
    ) == [*inliers, 0.12, None]


def test_zeros_are_excluded_from_bounds_and_left_unchanged(outcome):
    inliers = [0.0] * 30 + [5.76] * 20
    assert outcome(ReplaceWithMode(NonZeroSigmaDetector("v", 3)), [*inliers, 5.9]) == [
        *inliers,
        5.76,
    ]


def test_non_median_detector_fits_bounds_without_median_values(outcome):
    inliers = [0.5] * 60 + [0.0] * 30
    assert outcome(
        ReplaceWithMedian(NonMedianSigmaDetector("v", 4)), [*inliers, 0.08]
    ) == [*inliers, 0.5]


def test_outliers_are_repaired_independently_per_group(outcome):
    rows = (
        [("a", 0.0)] * 15
        + [("b", 1.0)] * 15
        + [(None, 0.0)] * 15
        + [(None, 50.0), ("a", 1.0)]
    )
    repaired = outcome(
        ReplaceWithMedian(SigmaDetector("v", 3, by=("g",))), rows, "g string, v double"
    )
    assert repaired == [value for _, value in rows[:-1]] + [0.0]


def test_replaces_nulls_and_outliers_with_group_inlier_mean(outcome):
    rule = ReplaceWithInlierMean(
        SigmaDetector("v", 3), places=1, by=("g",), fill_gaps=True
    )
    schema = "g string, v double"
    rows = [("card", 2.0), ("cash", 0.0)] * 20 + [
        ("card", 99.0),
        ("cash", None),
        ("other", 99.0),
        (None, None),
    ]
    assert outcome(rule, rows, schema)[-4:] == [2.0, 0.0, None, None]
    assert outcome(rule, [("card", 2.0), ("card", None)], schema) == [2.0, None]


def test_residual_detector_flags_only_rows_with_positive_predictions(spark):
    rows = [(19.0, 10.0), (17.0, 10.0), (5.0, 0.0), (100.0, -1.0), (None, 1.0)]
    df = create_literal_df(spark, rows, "y double, x double")
    flags_df = df.select(
        RegressionResidualDetector("y", "x", 0.8).is_outlier(
            Statistics.of(slope=1.0, intercept=0.0)
        )
    )
    assert [flag for (flag,) in flags_df.collect()] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_replaces_outlier_fare_with_inlier_regression_prediction(outcome):
    rule = ReplaceWithInlierRegression(
        RegressionResidualDetector("y", "x", 0.8), places=2
    )
    schema = "x double, y double"
    inliers = [(float(miles), 3 + 2.5 * miles) for miles in range(1, 30)]
    assert outcome(rule, [*inliers, (10.0, 90.0), (None, 500.0)], schema)[-2:] == [
        28.0,
        500.0,
    ]


def test_fares_are_unchanged_when_inlier_regression_cannot_be_fitted(outcome):
    rows = [(1.0, 10.0), (1.0, 10.0), (2.0, 0.0), (2.0, 40.0)]
    rule = ReplaceWithInlierRegression(
        RegressionResidualDetector("y", "x", 0.8), places=2
    )
    assert outcome(rule, rows, "x double, y double") == [10, 10, 0, 40]


def test_boundary_value_is_assigned_to_lower_bin(outcome):
    bins = EqualWidthBins("v", tuple("abcde"))
    assert outcome(bins, [0.0, 2.0, 2.01, 10.0, None]) == [0, 0, 1, 4, None]
    assert outcome(bins, [7.0, 7.0, None]) == [2, 2, None]


def test_ordinal_encoder_maps_unknown_values_to_null(outcome):
    assert outcome(
        encode.OrdinalEncoder("v", ("N", "Y")), ["Y", "N", "y", None], "v string"
    ) == [1, 0, None, None]


def test_values_with_same_normalized_name_share_indicator_column(spark):
    df = create_literal_df(
        spark,
        [("Tick`s Inc.",), ("tick`s_inc.",), ("Other",), (None,)],
        "vendor string",
    )
    encoded_df = encode.Indicators.fit(df, ["vendor"]).apply(df)
    assert encoded_df.columns == ["vendor_other", "vendor_tick`s_inc."]
    assert collect_rows(encoded_df) == [(0, 1), (0, 1), (1, 0), (0, 0)]

    labels = {"vendor_never_seen": "Never", "vendor_tick`s_inc.": "Tick"}
    decoded_df = encoded_df.select(
        encode.label_from_indicators(encoded_df, labels, "Unknown")
    )
    assert [label for (label,) in decoded_df.collect()] == [
        "Tick",
        "Tick",
        "Unknown",
        "Unknown",
    ]


def test_one_hot_encoding_keeps_all_categories_at_high_cardinality(spark):
    vendors_df = spark.range(10_001).select(col("id").cast("string").alias("vendor"))
    encoded_df = encode.Indicators.fit(vendors_df, ["vendor"]).apply(
        create_literal_df(spark, [("10000",)], "vendor string")
    )
    assert len(encoded_df.columns) == 10_001
    assert collect_rows(
        encoded_df.select(
            encode.active_indicator_names(encoded_df.columns).alias("set")
        )
    ) == [("vendor_10000",)]


def test_shared_labels_follow_code_point_order(spark, either_scale):
    locations = ["b", "a", "c", "B", "\uff5e", "\U0001f695", "", "a ", "é"]
    rows = [(location, None) for location in locations[:5]] + [
        ("a", location) for location in locations
    ]
    df = create_literal_df(spark, rows, "x string, y string")
    encoded_df = encode.SharedLabels.fit(df, ["x", "y"]).apply(df, ["x", "y"])
    codes = {location: i for i, location in enumerate(sorted(locations))}
    assert_same_rows(
        collect_rows(encoded_df),
        [(x, y, codes[x], codes.get(y)) for x, y in collect_rows(df)],
    )


def test_frequency_codes_rank_most_frequent_first_and_round_trip(spark, either_scale):
    rows = [(1, "b", "z"), (2, "a", "z"), (3, "c", "z"), (4, "c", "a")]
    df = create_literal_df(spark, rows, "i int, x string, y string")
    encoder = encode.FrequencyCodes.fit(df, ["x", "y"])
    assert_same_rows(
        collect_rows(encoder.encode(df)), [(1, 2, 0), (2, 1, 0), (3, 0, 0), (4, 0, 1)]
    )
    assert_same_rows(collect_rows(encoder.decode(encoder.encode(df))), collect_rows(df))


def test_get_required_rules_returns_only_column_dependencies():
    def get_rule_outputs(*columns):
        return [
            rule.output for rule in get_required_rules(green_cleaning.RULES, columns)
        ]

    assert get_rule_outputs("pu_location") == []
    assert get_rule_outputs("tip_amount") == ["payment_type", "tip_amount"]
    assert get_rule_outputs("fare_amount") == ["trip_distance", "fare_amount"]
    assert get_rule_outputs("extra") == ["extra", "payment_type", "extra"]


def test_batched_fitting_matches_sequential_fitting(spark, awkward_dir):
    trips_df = sequential_df = read_table(spark, awkward_dir, "green_trips")
    for rule in green_cleaning.RULES:
        sequential_df = rule.fit(sequential_df).apply(sequential_df)
    assert_same_rows(
        collect_rows(apply_rules(trips_df, fit_rules(trips_df, green_cleaning.RULES))),
        collect_rows(sequential_df),
    )


def test_saved_rules_apply_to_new_data_without_refitting(spark, tmp_path):
    rules = [FillMode("g"), FillGroupMedian("v", by=("g",))]
    path = str(tmp_path)
    schema = "g string, v double"
    fitted_rules = fit_rules(
        create_literal_df(spark, [("a", 0.1), ("a", 0.2), ("b", 9.0)], schema), rules
    )
    with pytest.raises(FileNotFoundError):
        load_rules(spark, path, rules)
    save_rules(spark, path, fitted_rules)

    new_df = create_literal_df(
        spark, [(None, None), ("new", None), ("new", 5.0)], schema
    )
    cleaned_df = apply_rules(new_df, load_rules(spark, path, rules))
    assert sorted(collect_rows(cleaned_df)) == [
        ("a", (0.1 + 0.2) / 2),
        ("new", 0.0),
        ("new", 5.0),
    ]
    with pytest.raises(ValueError, match="other rules"):
        load_rules(spark, path, rules[::-1])
    with pytest.raises(FileExistsError):
        save_rules(spark, path, fitted_rules)
