"""Queries that run each streaming job on all available input and return its persisted output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagfall.functions.calendar import timestamp_ntz_literal
from flagfall.operators.columns import filter_in_month
from flagfall.plans.geocoding import TRIP_COORDINATES
from flagfall.queries.inputs import MONTH, green_trips, create_cache
from flagfall.runtime.scratch import new_scratch_path
from flagfall.sources.schemas import GREEN_PICKUP, ROW_ID
from flagfall.sources.tables import table_path
from flagfall.streaming import green, yellow

# The fare alert model is fitted on the first half of the month and scores all later trips.
ALERTS_START_DATE = date(MONTH.year, MONTH.month, 16)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, accepted and rejected line counts per file."""
    return green.CsvIngestStream(spark, new_scratch_path(spark, "ingest")).run(
        table_path(data_dir, "green_csv_lines")
    )


def stream_correct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's corrected green trips, deduplicated by source record."""
    job = green.CorrectedTripsStream(spark, new_scratch_path(spark, "corrected"), MONTH)
    return job.run(table_path(data_dir, "green_trips"))


def stream_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's running trip count and averages for each green route."""
    return green.RouteCountsStream(spark, new_scratch_path(spark, "routes"), MONTH).run(
        table_path(data_dir, "green_trips")
    )


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known data quality issues in green trips per pickup day."""
    return green.DailyQualityStream(spark, new_scratch_path(spark, "quality")).run(
        table_path(data_dir, "green_trips")
    )


def stream_add_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup and dropoff coordinates of each green trip."""
    job = green.GeocodingStream(
        spark, new_scratch_path(spark, "geocoded"), create_cache(spark, data_dir)
    )
    return job.run(table_path(data_dir, "green_trips")).select(
        ROW_ID, *TRIP_COORDINATES
    )


def stream_fare_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fare regression on the first half of the month and return the outliers among later green trips."""
    month_trips = filter_in_month(green_trips(spark, data_dir), GREEN_PICKUP, MONTH)
    training_trips = month_trips.filter(
        col(GREEN_PICKUP) < timestamp_ntz_literal(ALERTS_START_DATE.isoformat())
    )
    job = green.FareAlertStream(
        spark, new_scratch_path(spark, "alerts"), training_trips, ALERTS_START_DATE
    )
    return job.run(table_path(data_dir, "green_trips"))


def stream_yellow_hourly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow trip count and total miles per hour and pickup zone."""
    return yellow.HourlyTripsStream(spark, new_scratch_path(spark, "hourly")).run(
        table_path(data_dir, "yellow_trips")
    )
