"""Queries that ingest, compare and merge the green CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.plans import deliveries
from flagfall.plans.backfill import MonthlyBackfill
from flagfall.plans.encoded_history import EncodedHistory
from flagfall.plans.green_encoding import collapse_indicators
from flagfall.plans.trip_history import TripHistory
from flagfall.queries.inputs import read_csv_lines
from flagfall.runtime.scratch import new_scratch_path
from flagfall.sources.csv_lines import infer_file_schemas
from flagfall.sources.schemas import ROUTE_KEY, ROW_ID


def green_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid CSV lines into a typed trips table and return it. Malformed lines are quarantined."""
    trips, _ = deliveries.ingest(
        read_csv_lines(spark, data_dir), new_scratch_path(spark, "ingest")
    )
    return trips.read()


def green_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines and return each with its first parse error."""
    return deliveries.quarantine(
        read_csv_lines(spark, data_dir), new_scratch_path(spark, "quarantine")
    ).read()


def csv_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's columns, missing value counts and inferred types to detect schema drift."""
    return infer_file_schemas(read_csv_lines(spark, data_dir))


def resent_trips_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and duplicate trips per file to detect redelivered files."""
    return deliveries.count_duplicate_trips_by_file(read_csv_lines(spark, data_dir))


def monthly_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's null rate and median month over month to detect data drift."""
    return deliveries.build_monthly_profile(
        deliveries.parse_delivered_trips(read_csv_lines(spark, data_dir))
    )


def monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all delivered months into one cleaned table and return monthly counts and control totals."""
    backfill = MonthlyBackfill(spark, new_scratch_path(spark, "backfill"))
    backfill.run(read_csv_lines(spark, data_dir))
    return backfill.summary()


def encoded_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode cleaned trips incrementally by month, keeping existing codes stable, and return each trip's codes."""
    backfill = MonthlyBackfill(spark, new_scratch_path(spark, "backfill"))
    backfill.run(read_csv_lines(spark, data_dir))
    history = EncodedHistory(spark, new_scratch_path(spark, "encoded_history"))
    history.add_months(backfill.table)
    trips = collapse_indicators(history.read()).withColumnRenamed(ROW_ID, "line_id")
    label_columns = [f"{name}_labels" for name in ROUTE_KEY]
    return trips.select(
        "line_id",
        deliveries.FILE_MONTH,
        "store_and_fwd_flag",
        "indicators",
        *ROUTE_KEY,
        *label_columns,
    )


def late_trip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into a deduplicated history table and summarize trips by pickup month."""
    history = TripHistory(spark, new_scratch_path(spark, "history"))
    history.merge(read_csv_lines(spark, data_dir))
    return history.summary()
