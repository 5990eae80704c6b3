"""Queries that run the full green cleaning pipeline, or an individual step, on the raw trips."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.repair import OutlierRepair
from flagfall.operators.rules import apply_rules, get_audit_entries, fit_rules
from flagfall.plans import green_cleaning, quality
from flagfall.queries.inputs import MONTH, read_csv_lines, green_trips
from flagfall.runtime.scratch import new_scratch_path
from flagfall.sources.audit_lookup import AuditLookup
from flagfall.sources.csv_lines import parse_lines
from flagfall.sources.saved_rules import load_rules, save_rules
from flagfall.sources.schemas import GREEN_MEASURES, GREEN_TRIP, ROW_ID


def green_correct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the month's trips and correct negative values and known typos."""
    return green_cleaning.correct_trips(green_trips(spark, data_dir), MONTH)


def green_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the month's trips, impute missing values, repair outliers and recompute totals."""
    return green_cleaning.clean_trips(green_trips(spark, data_dir), MONTH)


def green_cleaning_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each known data quality issue before and after cleaning to validate the result."""
    return quality.run_cleaning_checks(green_trips(spark, data_dir), MONTH)


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's imputed and replaced value counts, and its sum before and after cleaning."""
    return quality.compute_cleaning_impact(
        green_cleaning.correct_trips(green_trips(spark, data_dir), MONTH)
    )


def clean_with_saved_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all valid CSV lines using saved rules fitted on the month's trips, without refitting."""
    path = new_scratch_path(spark, "rules")
    corrected = green_cleaning.correct_trips(green_trips(spark, data_dir), MONTH)
    save_rules(spark, path, green_cleaning.fit_cleaning_rules(corrected))

    csv_trips = green_cleaning.correct_values(
        parse_lines(read_csv_lines(spark, data_dir), GREEN_TRIP)
    )
    cleaned = green_cleaning.apply_cleaning(
        csv_trips, load_rules(spark, path, green_cleaning.RULES)
    )
    return cleaned.select(
        "line_id", "store_and_fwd_flag", "payment_type", *GREEN_MEASURES
    )


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the six columns with missing values, recording constant and mode fill values in an audit lookup."""
    trips = green_trips(spark, data_dir)
    fitted_rules = fit_rules(trips, green_cleaning.FILL_RULES)
    AuditLookup(spark, new_scratch_path(spark, "audit_lookup")).write(
        get_audit_entries(fitted_rules)
    )
    return apply_rules(trips, fitted_rules).select(
        ROW_ID, *(rule.column for rule in green_cleaning.FILL_RULES)
    )


def repair_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace passenger count outliers with the median of the inliers."""
    return _apply_repair(spark, data_dir, green_cleaning.PASSENGER_REPAIR)


def repair_mta_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace MTA tax outliers with the median, using bounds computed from the non-median values."""
    return _apply_repair(spark, data_dir, green_cleaning.MTA_TAX_REPAIR)


def repair_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``extra`` outliers within each rate and payment type group with the group median."""
    return _apply_repair(spark, data_dir, green_cleaning.EXTRA_REPAIR)


def repair_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace outlier and missing tips with the mean inlier tip for their payment type."""
    return _apply_repair(spark, data_dir, green_cleaning.TIP_REPAIR)


def repair_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace toll outliers with the mode of the nonzero tolls. Trips without a toll are unchanged."""
    return _apply_repair(spark, data_dir, green_cleaning.TOLLS_REPAIR)


def repair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace distance outliers with the mean of the inliers."""
    return _apply_repair(spark, data_dir, green_cleaning.DISTANCE_REPAIR)


def repair_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers by regressing fare on distance, then replace them with predictions refitted on the inliers."""
    return _apply_repair(spark, data_dir, green_cleaning.FARE_REPAIR)


def _apply_repair(spark: SparkSession, data_dir: str, rule: OutlierRepair) -> DataFrame:
    return rule.repair(green_trips(spark, data_dir)).select(
        ROW_ID, rule.column, "is_outlier"
    )
