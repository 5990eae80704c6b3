"""Sketch and model queries. Results are approximate, so they are tested against error bounds, not reference SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from flagfall.operators.sketches import estimate_quantiles, estimate_quartiles
from flagfall.plans import fleets
from flagfall.plans.fare_model import evaluate_fare_model
from flagfall.plans.payment_model import evaluate_payment_model
from flagfall.queries.inputs import MONTH, green_trips, yellow_trips
from flagfall.runtime.scratch import new_scratch_path
from flagfall.sources.schemas import GREEN_MEASURES

QUARTILE_RANK_ERROR = 0.001
MEDIAN_RANK_ERROR = 0.01

# Models are trained on trips before this date and evaluated on the last week of the month.
HOLDOUT_START_DATE = date(MONTH.year, MONTH.month, 24)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each green measure, with a rank error of at most 0.1%."""
    return estimate_quartiles(
        green_trips(spark, data_dir), GREEN_MEASURES, QUARTILE_RANK_ERROR
    )


def approx_median_fare_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median green fare per pickup zone, with a rank error of at most 1%."""
    trips_by_zone = (
        green_trips(spark, data_dir)
        .dropna(subset=["pu_location", "fare_amount"])
        .groupBy("pu_location")
    )
    median_estimate = estimate_quantiles(col("fare_amount"), 0.5, MEDIAN_RANK_ERROR)
    return trips_by_zone.agg(
        count("*").alias("fares"), median_estimate.alias("median_estimate")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column for both fleets."""
    return fleets.estimate_column_cardinality(
        green_trips(spark, data_dir), yellow_trips(spark, data_dir)
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.2% of rows across both fleets."""
    return fleets.find_frequent_routes(
        green_trips(spark, data_dir), yellow_trips(spark, data_dir)
    )


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares for paid green trips in the holdout week, using tariffs fitted on earlier trips."""
    evaluation = evaluate_fare_model(
        green_trips(spark, data_dir),
        MONTH,
        HOLDOUT_START_DATE,
        new_scratch_path(spark, "fares"),
    )
    return evaluation.predictions.drop("line_fare")


def payment_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the payment type for green trips that are unlabeled or in the holdout set."""
    trips = green_trips(spark, data_dir)
    return evaluate_payment_model(
        trips, HOLDOUT_START_DATE, new_scratch_path(spark, "payments")
    ).predictions
