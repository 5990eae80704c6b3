"""Ingestion of green taxi CSV deliveries, whose file names contain the month they cover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, min_by

from flagfall.functions.calendar import month_in
from flagfall.functions.numeric import percentage
from flagfall.operators.aggregates import quantiles
from flagfall.operators.duplicates import group_equal_rows
from flagfall.operators.profile import value_counts
from flagfall.operators.tally import OCCURRENCES, weighted_count_if
from flagfall.runtime.concurrency import run_concurrently
from flagfall.runtime.scratch import checkpoint, materialize
from flagfall.sources.csv_lines import parse_lines, get_rejected_lines
from flagfall.sources.dataset import Dataset
from flagfall.sources.schemas import GREEN_COLUMNS, GREEN_MEASURES, GREEN_TRIP, ROW_ID

FILE_MONTH = "file_month"


def ingest(lines: DataFrame, output_path: str) -> tuple[Dataset, Dataset]:
    """Write parsed records to ``trips`` and malformed lines, with their rejection reasons, to ``quarantine``."""
    trips = Dataset(lines.sparkSession, f"{output_path}/trips")
    _, rejects = run_concurrently(
        lines.sparkSession,
        lambda: trips.write(parse_lines(lines, GREEN_TRIP)),
        lambda: quarantine(lines, f"{output_path}/quarantine"),
    )
    return trips, rejects


def quarantine(lines: DataFrame, path: str) -> Dataset:
    """Write malformed lines with their file, line number and rejection reason, so that they can be resubmitted."""
    rejects = Dataset(lines.sparkSession, path)
    rejects.write(get_rejected_lines(lines, GREEN_TRIP))
    return rejects


def with_file_month(lines: DataFrame) -> DataFrame:
    """Add :data:`FILE_MONTH`, dropping lines whose file name contains no month."""
    return lines.withColumn(FILE_MONTH, month_in(col("file_name"))).dropna(
        subset=[FILE_MONTH]
    )


def parse_delivered_trips(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into trips with their :data:`FILE_MONTH`, using the line ID as ``row_id``."""
    trips = parse_lines(
        with_file_month(lines), GREEN_TRIP, keep=["line_id", FILE_MONTH]
    )
    return trips.withColumnRenamed("line_id", ROW_ID)


def count_duplicate_trips_by_file(lines: DataFrame) -> DataFrame:
    """Split each file's parseable line count into ``new_trips``, ``repeated_in_file`` and ``from_other_file``.

    A trip is new in the file where it first appears. Its first occurrence in any other file is a cross-file
    duplicate, and further occurrences within a file are in-file duplicates.
    """
    trips = parse_lines(lines, GREEN_TRIP, keep=["line_id", "file_name"])
    grouped = group_equal_rows(trips, [*GREEN_COLUMNS, "file_name"])
    file_trips = materialize(
        grouped.agg(count("*").alias("lines"), F.min("line_id").alias("first_line"))
    )
    first_seen = group_equal_rows(file_trips, GREEN_COLUMNS).agg(
        min_by("file_name", "first_line").alias("file_name")
    )
    file_counts = file_trips.groupBy("file_name").agg(
        F.sum("lines").alias("readable_lines"), count("*").alias("trips")
    )
    new_trip_count = coalesce("count", lit(0))
    return file_counts.join(
        first_seen.groupBy("file_name").count(), "file_name", "left"
    ).select(
        "file_name",
        "readable_lines",
        new_trip_count.alias("new_trips"),
        (col("readable_lines") - col("trips")).alias("repeated_in_file"),
        (col("trips") - new_trip_count).alias("from_other_file"),
    )


def build_monthly_profile(trips: DataFrame) -> DataFrame:
    """Return each measure's null percentage and median per file month, alongside the previous month's values."""
    group_keys = [FILE_MONTH, "column_name"]
    value = col("number_value")
    counts = checkpoint(value_counts(trips, GREEN_MEASURES, by=[FILE_MONTH])).frame
    null_stats = counts.groupBy(group_keys).agg(
        F.sum(OCCURRENCES).alias("row_count"),
        percentage(weighted_count_if(value.isNull()), F.sum(OCCURRENCES)).alias(
            "missing_pct"
        ),
    )
    medians = quantiles(counts, "number_value", {"median_value": 0.5}, group_keys)
    month_window = Window.partitionBy("column_name").orderBy(FILE_MONTH)
    return null_stats.join(medians, group_keys, "left").select(
        "*",
        lag("missing_pct").over(month_window).alias("previous_missing_pct"),
        lag("median_value").over(month_window).alias("previous_median"),
    )
