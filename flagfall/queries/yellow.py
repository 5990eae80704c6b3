"""Queries for the yellow batch job, its individual steps and its analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagfall.plans import yellow_analyses, yellow_cleaning
from flagfall.plans.yellow_batch import (
    CODE_BOOK_FORMAT,
    YellowBatchJob,
    read_decoded_trips,
)
from flagfall.queries.inputs import yellow_trips
from flagfall.runtime.scratch import new_scratch_path
from flagfall.sources.dataset import Dataset
from flagfall.sources.tables import table_path


def yellow_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job and return its table of deduplicated, imputed and label-encoded trips."""
    return YellowBatchJob(
        spark,
        table_path(data_dir, "yellow_trips"),
        new_scratch_path(spark, "yellow_batch"),
    ).run()


def yellow_decoded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job and decode its output table using the saved code book."""
    output_path = new_scratch_path(spark, "yellow_batch")
    YellowBatchJob(spark, table_path(data_dir, "yellow_trips"), output_path).run()
    return read_decoded_trips(spark, output_path)


def yellow_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, imputed trips with their duration, day type and week of the month."""
    return _load_cleaned_trips(spark, data_dir)


def yellow_code_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category-to-code mapping to CSV and read it back."""
    code_book = Dataset(spark, new_scratch_path(spark, "code_book"), CODE_BOOK_FORMAT)
    code_book.write_if_absent(
        lambda: yellow_cleaning.fit_codes(
            _load_cleaned_trips(spark, data_dir, up_to="payment_type")
        ).table
    )
    return code_book.read()


def yellow_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing value rate per column, before and after imputation."""
    return yellow_cleaning.missing_report(
        yellow_cleaning.distinct_trips(yellow_trips(spark, data_dir))
    )


def yellow_same_location_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with the same pickup and dropoff zone."""
    return yellow_trips(spark, data_dir).filter(
        col("pu_location") == col("do_location")
    )


def yellow_fare_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare per payment type."""
    return yellow_analyses.fare_by_payment(
        _load_cleaned_trips(spark, data_dir, up_to="fare_amount")
    )


def yellow_distance_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean distance for weekdays and weekends."""
    return yellow_analyses.distance_by_weekend(_load_cleaned_trips(spark, data_dir))


def yellow_trips_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days of the month by descending trip count."""
    return yellow_analyses.trips_by_day_of_month(_load_cleaned_trips(spark, data_dir))


def yellow_total_for_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean total amount for trips with more than two passengers."""
    return yellow_analyses.total_for_groups(
        _load_cleaned_trips(spark, data_dir, up_to="total_amount")
    )


def yellow_tip_single_vs_multiple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tip for single-passenger and multi-passenger trips."""
    return yellow_analyses.tip_single_vs_multiple(
        _load_cleaned_trips(spark, data_dir, up_to="tip_amount")
    )


def yellow_weekend_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weekend routes between known locations by trip count."""
    return yellow_analyses.weekend_routes(_load_cleaned_trips(spark, data_dir))


def _load_cleaned_trips(
    spark: SparkSession, data_dir: str, up_to: str | None = None
) -> DataFrame:
    return yellow_cleaning.clean_trips(yellow_trips(spark, data_dir), up_to)
