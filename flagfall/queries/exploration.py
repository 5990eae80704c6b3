"""Exact profiling queries on the raw green trips, without deduplication or corrections."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import profile
from flagfall.plans import exploration
from flagfall.queries.inputs import green_trips
from flagfall.runtime.scratch import checkpoint, new_scratch_path
from flagfall.sources.schemas import GREEN_COLUMNS, GREEN_MEASURES


def green_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiles and return each column's type, null rate, summary statistics and most frequent string."""
    return exploration.explore(
        green_trips(spark, data_dir), new_scratch_path(spark, "exploration")
    )["columns"].read()


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and string columns of the first 20 rows, with the total row count."""
    return exploration.preview(green_trips(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations between measures."""
    return profile.correlations(green_trips(spark, data_dir), GREEN_MEASURES)


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each column, including ties."""
    return profile.all_modes(
        checkpoint(
            profile.value_counts(green_trips(spark, data_dir), GREEN_COLUMNS)
        ).frame
    )


def small_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values of columns with fewer than 10 distinct values, to help spot codes and misspellings."""
    return exploration.small_domains(green_trips(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for payment type, trip type, rate type and passenger count, most frequent first."""
    return exploration.category_counts(
        profile.value_counts(green_trips(spark, data_dir), exploration.COUNTED_COLUMNS)
    )


def ehail_fees_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by vendor and e-hail fee."""
    return exploration.ehail_fees_by_vendor(green_trips(spark, data_dir))


def extra_by_payment_and_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the extra charge and its null count by payment type and rate type."""
    return exploration.extra_by_payment_and_rate(green_trips(spark, data_dir))


def mean_fare_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare per trip type and per vendor."""
    return exploration.mean_fare_by_category(green_trips(spark, data_dir))


def frequency_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fares and distances in right-closed bins."""
    return exploration.frequency_classes(green_trips(spark, data_dir))


def fare_and_distance_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms covering the full range of fares and distances."""
    return exploration.histograms(green_trips(spark, data_dir))
