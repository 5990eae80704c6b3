"""Exploratory analysis of a raw green taxi delivery, before any cleaning."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.types import StringType, TimestampNTZType

from flagfall.functions.numeric import sum_or_zero
from flagfall.operators import binning, profile
from flagfall.operators.aggregates import quantiles
from flagfall.operators.columns import columns_of_type
from flagfall.operators.reshape import unpivot_columns
from flagfall.operators.tally import (
    OCCURRENCES,
    weighted_count_if,
    build_frequency_table,
)
from flagfall.plans.quality import reconcile_totals
from flagfall.plans.reports import write_reports
from flagfall.runtime.concurrency import run_concurrently
from flagfall.runtime.scratch import materialize
from flagfall.sources.dataset import Dataset
from flagfall.sources.schemas import GREEN_COLUMNS, GREEN_MEASURES, GREEN_TRIP, ROW_ID

COUNTED_COLUMNS = ("payment_type", "trip_type", "rate_type", "passenger_count")
BINS = {"fare_amount": 5, "trip_distance": 7}
LOW_CARDINALITY_THRESHOLD = 10
PREVIEW_ROWS = 20


def explore(trips: DataFrame, output_path: str) -> dict[str, Dataset]:
    """Write each report to ``output_path/<name>`` and return the datasets keyed by report name."""
    count_reports = {
        "columns": describe_columns,
        "column_modes": profile.all_modes,
        "small_domains": partial(
            profile.small_domains, below=LOW_CARDINALITY_THRESHOLD
        ),
        "category_counts": category_counts,
    }
    trip_reports = {
        "correlation_matrix": partial(profile.correlations, columns=GREEN_MEASURES),
        "total_reconciliation": reconcile_totals,
        "ehail_fees_by_vendor": ehail_fees_by_vendor,
        "extra_by_payment_and_rate": extra_by_payment_and_rate,
        "mean_fare_by_category": mean_fare_by_category,
        "frequency_classes": frequency_classes,
        "fare_and_distance_histograms": histograms,
    }
    count_datasets, trip_datasets = run_concurrently(
        trips.sparkSession,
        lambda: write_reports(
            materialize(profile.value_counts(trips, GREEN_COLUMNS)),
            count_reports,
            output_path,
        ),
        lambda: write_reports(trips, trip_reports, output_path),
    )
    return count_datasets | trip_datasets


def preview(trips: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the ID, timestamp and string columns of the first rows, with the delivery's ``total_rows``.

    The cutoff is computed from the ID column alone, which lets Parquet skip nearly all data in the other columns.
    """
    preview_columns = [
        ROW_ID,
        *columns_of_type(trips, TimestampNTZType),
        *columns_of_type(trips, StringType),
    ]
    (last_id,) = (
        trips.select(ROW_ID).orderBy(ROW_ID).limit(num_rows).agg(F.max(ROW_ID)).first()
    )
    first_rows = (
        trips.filter(col(ROW_ID) <= last_id)
        .select(preview_columns)
        .orderBy(ROW_ID)
        .limit(num_rows)
    )
    return first_rows.withColumn("total_rows", trips.agg(count("*")).scalar())


def describe_columns(counts: DataFrame) -> DataFrame:
    """Profile each trip column's type, nulls, spread, skewness and string mode from materialized value counts."""
    return profile.describe(
        counts, [(field.name, field.dataType.simpleString()) for field in GREEN_TRIP]
    )


def category_counts(counts: DataFrame) -> DataFrame:
    """Rank the values of :data:`COUNTED_COLUMNS` by descending frequency, using their value counts."""
    ranked_df = profile.rank_values_by_frequency(
        counts.filter(col("column_name").isin(*COUNTED_COLUMNS))
    )
    trip_count = col(OCCURRENCES).alias("trip_count")
    return ranked_df.select(
        "column_name", "position", "text_value", "number_value", trip_count
    )


def small_domains(trips: DataFrame) -> DataFrame:
    """Return the values of each low-cardinality column, without computing value counts for the other columns."""
    candidates = profile.find_low_cardinality_columns(
        trips, GREEN_COLUMNS, LOW_CARDINALITY_THRESHOLD
    )
    return profile.small_domains(
        profile.value_counts(trips, candidates), LOW_CARDINALITY_THRESHOLD
    )


def ehail_fees_by_vendor(trips: DataFrame) -> DataFrame:
    """Count trips per vendor and e-hail fee, excluding nulls."""
    vendor_fees = trips.select("vendor", "ehail_fee").dropna()
    return vendor_fees.groupBy(vendor_fees.columns).agg(count("*").alias("trip_count"))


def extra_by_payment_and_rate(trips: DataFrame) -> DataFrame:
    """Return the null count, sum and median of ``extra`` per payment and rate type, to guide imputation."""
    group_keys = ["payment_type", "rate_type"]
    extra = col("extra")
    occurrences = col(OCCURRENCES)
    counts = build_frequency_table(
        trips.dropna(subset=group_keys), [*group_keys, "extra"]
    )
    totals = counts.groupBy(group_keys).agg(
        F.sum(occurrences).alias("trip_count"),
        weighted_count_if(extra.isNull()).alias("missing"),
        sum_or_zero(extra * occurrences).alias("extra_sum"),
    )
    return totals.join(
        quantiles(counts, "extra", {"extra_median": 0.5}, group_keys),
        group_keys,
        "left",
    )


def mean_fare_by_category(trips: DataFrame) -> DataFrame:
    """Return the mean fare per trip type and per vendor."""
    return (
        unpivot_columns(trips, ["trip_type", "vendor"], keep=["fare_amount"])
        .dropna(subset=["value"])
        .groupBy("column_name", col("value").alias("category"))
        .agg(avg("fare_amount").alias("mean_fare"))
    )


def frequency_classes(trips: DataFrame) -> DataFrame:
    """Count fares and distances in right-inclusive bins."""
    return binning.frequency_classes(trips, BINS).withColumnsRenamed(
        {"bin_no": "class_no", "row_count": "trip_count"}
    )


def histograms(trips: DataFrame) -> DataFrame:
    """Build fare and distance histograms whose bins cover the full range of values."""
    return binning.histograms(trips, BINS).withColumnRenamed("row_count", "trip_count")
