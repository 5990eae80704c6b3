"""Queries that run the green job's feature and encoding steps individually, fitted on the raw trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flagfall.operators.binning import fit_bins
from flagfall.operators.encode import Indicators, SharedLabels
from flagfall.operators.rules import apply_rules, get_audit_entries
from flagfall.plans.green_encoding import (
    CATEGORIES,
    FLAG_CODES,
    RANGES,
    add_week_features,
    collapse_categories,
)
from flagfall.queries.inputs import green_trips
from flagfall.runtime.concurrency import run_concurrently
from flagfall.runtime.scratch import new_scratch_path
from flagfall.sources.audit_lookup import AuditLookup
from flagfall.sources.dataset import Dataset
from flagfall.sources.schemas import ROUTE_KEY, ROW_ID


def bin_distance_and_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket trip distance and total amount into five bins each, recording the bin labels in an audit lookup."""
    trips = green_trips(spark, data_dir)
    fitted_bins = fit_bins(trips, RANGES)
    AuditLookup(spark, new_scratch_path(spark, "audit_lookup")).write(
        get_audit_entries(fitted_bins)
    )
    return apply_rules(trips, fitted_bins).select(
        ROW_ID, *(rule.output for rule in RANGES)
    )


def week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's week of the year and that week's start and end dates."""
    return add_week_features(green_trips(spark, data_dir)).select(
        ROW_ID, "week_number", "date_range"
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a one-hot encoded table and return each trip's encoded flag and active indicators."""
    trips = green_trips(spark, data_dir)
    flag_encoder = FLAG_CODES.fit(trips)
    one_hot_encoder = Indicators.fit(trips, CATEGORIES)
    encoded = Dataset(spark, new_scratch_path(spark, "encoded"))
    run_concurrently(
        spark,
        lambda: encoded.write(one_hot_encoder.apply(flag_encoder.apply(trips))),
        lambda: AuditLookup(spark, new_scratch_path(spark, "audit_lookup")).write(
            get_audit_entries([flag_encoder])
        ),
    )
    indicator_count = lit(len(one_hot_encoder.names)).alias("indicator_count")
    return collapse_categories(flag_encoder.apply(trips)).select(
        ROW_ID, FLAG_CODES.column, "indicators", indicator_count
    )


def encode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode pickup and dropoff locations with a shared, alphabetically ordered codebook."""
    trips = green_trips(spark, data_dir).select(ROW_ID, *ROUTE_KEY)
    return SharedLabels.fit(trips, ROUTE_KEY).apply(trips, ROUTE_KEY)
