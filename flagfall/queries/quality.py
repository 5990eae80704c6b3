"""Data quality checks on the raw green trips, before any cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagfall.operators.aggregates import least_squares
from flagfall.operators.columns import filter_outside_month
from flagfall.operators.tally import build_frequency_table
from flagfall.operators.until_stable import (
    fit_bounds_iteratively,
    fit_regression_iteratively,
)
from flagfall.plans import quality
from flagfall.plans.green_cleaning import (
    DISTANCE_REPAIR,
    EXTRA_REPAIR,
    FARE_REPAIR,
    PASSENGER_REPAIR,
    TIP_REPAIR,
    absolute_fares,
)
from flagfall.queries.inputs import MONTH, green_trips
from flagfall.sources.schemas import GREEN_PICKUP

MAX_BOUND_ITERATIONS = 20
MAX_REGRESSION_ITERATIONS = 10


def negative_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a negative amount, distance or passenger count."""
    return green_trips(spark, data_dir).filter(quality.has_negative_measure())


def trips_outside_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose pickup time is not in the reporting month."""
    return filter_outside_month(green_trips(spark, data_dir), GREEN_PICKUP, MONTH)


def total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the totals that do and do not match the sum of their charges."""
    return quality.reconcile_totals(green_trips(spark, data_dir))


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds and outlier counts for five of the repair rules."""
    return quality.outlier_bounds(green_trips(spark, data_dir))


def extra_outliers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate type and payment type combinations that have outliers in ``extra``."""
    detector = EXTRA_REPAIR.detector
    report = detector.report(
        build_frequency_table(green_trips(spark, data_dir), detector.inputs)
    ).filter(col("outliers") > 0)
    return report.select(
        *detector.by, "outliers", col("row_count").alias("trip_count"), "outlier_pct"
    )


def trimmed_tip_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tip per payment type, excluding outliers."""
    counts = build_frequency_table(green_trips(spark, data_dir), TIP_REPAIR.inputs)
    means = TIP_REPAIR.inlier_means(
        counts.dropna(subset=["payment_type"]), TIP_REPAIR.detector.learn(counts)
    )
    return means.toDF("payment_type", "tips", "mean_tip")


def fare_distance_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of fare on distance and count the residual outliers."""
    report = FARE_REPAIR.detector.report(
        build_frequency_table(green_trips(spark, data_dir), FARE_REPAIR.inputs)
    )
    return report.select("pairs", "slope", "intercept", "outliers", "outlier_pct")


def fare_lines_by_rate_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fare regression per rate type, since flat and negotiated fares are not metered."""
    trips = absolute_fares(green_trips(spark, data_dir)).dropna(subset=["rate_type"])
    counts = build_frequency_table(trips, ["rate_type", *FARE_REPAIR.inputs])
    return least_squares(counts, "fare_amount", "trip_distance", by=["rate_type"])


def outlier_bounds_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit passenger count, tip and distance bounds until no outliers remain or the iteration limit is hit."""
    detectors = [
        rule.detector for rule in (PASSENGER_REPAIR, TIP_REPAIR, DISTANCE_REPAIR)
    ]
    return fit_bounds_iteratively(
        green_trips(spark, data_dir), detectors, MAX_BOUND_ITERATIONS
    )


def fare_line_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refit of the fare regression until the outlier set converges or the iteration limit is hit."""
    return fit_regression_iteratively(
        absolute_fares(green_trips(spark, data_dir)),
        FARE_REPAIR.detector,
        MAX_REGRESSION_ITERATIONS,
    )
