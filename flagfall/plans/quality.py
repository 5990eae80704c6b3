"""Data quality checks for known green trip defects, and reports that count them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, struct, when

from flagfall.functions.calendar import Month, format_date
from flagfall.functions.names import col, cols
from flagfall.functions.numeric import any_of, is_true, sum_or_zero
from flagfall.operators.columns import (
    any_negative,
    filter_in_month,
    total_matches_parts,
)
from flagfall.operators.duplicates import group_equal_rows
from flagfall.operators.outliers import SigmaDetector
from flagfall.operators.reshape import build_summary_table, union_all
from flagfall.operators.rules import get_input_columns
from flagfall.operators.tally import build_frequency_tables
from flagfall.plans.green_cleaning import (
    CHARGES,
    FILL_RULES,
    REPAIRS,
    RULES,
    TYPO_CORRECTIONS,
    apply_cleaning,
    correct_values,
    fit_cleaning_rules,
)
from flagfall.runtime.concurrency import run_concurrently
from flagfall.runtime.scratch import materialize
from flagfall.sources.schemas import GREEN_COLUMNS, GREEN_MEASURES, GREEN_PICKUP

# Charges that are null in the source when they don't apply, and the tolerance for reconciling totals.
OPTIONAL_CHARGES = ("extra", "ehail_fee", "congestion_surcharge")
TOTAL_TOLERANCE = 1e-5

REQUIRED_COLUMNS = ("payment_type", "passenger_count", "store_and_fwd_flag")


def has_negative_measure() -> Column:
    return any_negative(GREEN_MEASURES)


def has_valid_total() -> Column:
    return total_matches_parts(
        "total_amount", CHARGES, OPTIONAL_CHARGES, TOTAL_TOLERANCE
    )


def has_typo(column: str) -> Column:
    return col(column).isin(*TYPO_CORRECTIONS[column])


def reconcile_totals(trips: DataFrame) -> DataFrame:
    """Count the totals that match (``correct``) and don't match (``incorrect``) the sum of their charges."""
    validity_flags = trips.select(has_valid_total().alias("right"))
    return validity_flags.agg(
        count_if("right").alias("correct"), count_if(~F.col("right")).alias("incorrect")
    )


def count_defects_by_day(trips: DataFrame) -> DataFrame:
    """Count rows and known defects per ``pickup_day`` (``none`` for null pickups). Supports streaming input."""
    return trips.groupBy(
        coalesce(format_date(col(GREEN_PICKUP)), lit("none")).alias("pickup_day")
    ).agg(
        count("*").alias("row_count"),
        count_if(has_negative_measure()).alias("negative_rows"),
        count_if(any_of(has_typo(name) for name in TYPO_CORRECTIONS)).alias(
            "misspelt_rows"
        ),
        count_if(any_of(value.isNull() for value in cols(REQUIRED_COLUMNS))).alias(
            "incomplete_rows"
        ),
        count_if(~has_valid_total()).alias("wrong_totals"),
    )


def run_cleaning_checks(trips: DataFrame, month: Month) -> DataFrame:
    """Count failing rows per ``check_name``, before (``raw_count``) and after (``clean_count``) cleaning.

    Counting occurrences also deduplicates the raw rows, so that result is reused as the cleaning input.
    """
    raw = materialize(_count_row_occurrences(trips))
    corrected = correct_values(filter_in_month(raw, GREEN_PICKUP, month))
    cleaned = _count_row_occurrences(
        apply_cleaning(corrected, fit_cleaning_rules(corrected))
    )
    checks = {
        "negative": has_negative_measure(),
        "misspelt_payment": has_typo("payment_type"),
        "outside_month": ~is_true(month.contains(col(GREEN_PICKUP))),
        "passengers_333": has_typo("passenger_count"),
        "wrong_total": ~has_valid_total(),
        **{f"null_{rule.column}": col(rule.column).isNull() for rule in FILL_RULES},
    }
    return _count_defects(raw, checks, "raw_count").join(
        _count_defects(cleaned, checks, "clean_count"), "check_name"
    )


def compute_cleaning_impact(corrected: DataFrame) -> DataFrame:
    """Return each measure's ``filled`` and ``replaced`` value counts, and its sum before and after cleaning."""
    materialized = materialize(
        corrected.select(sorted({*GREEN_MEASURES, *get_input_columns(RULES)}))
    )
    cleaned = apply_cleaning(
        materialized.withColumn("_before", struct(*GREEN_MEASURES)),
        fit_cleaning_rules(materialized),
    )

    def build_impact_metrics(measure: str) -> tuple:
        before = F.col("_before")[measure]
        after = col(measure)
        is_filled = before.isNull() & after.isNotNull()
        is_replaced = before.isNotNull() & ~before.eqNullSafe(after)
        return (
            measure,
            count_if(is_filled),
            count_if(is_replaced),
            sum_or_zero(before),
            sum_or_zero(after),
        )

    output_columns = ["column_name", "filled", "replaced", "sum_before", "sum_after"]
    return build_summary_table(
        cleaned, output_columns, map(build_impact_metrics, GREEN_MEASURES)
    )


def outlier_bounds(trips: DataFrame) -> DataFrame:
    """Return the bounds and outlier count for each measure that has an ungrouped sigma detector."""
    detectors = [
        rule.detector
        for rule in REPAIRS
        if isinstance(rule.detector, SigmaDetector) and not rule.detector.by
    ]
    frequency_tables = build_frequency_tables(
        trips, [detector.inputs for detector in detectors]
    )
    reports = run_concurrently(
        trips.sparkSession,
        *(
            partial(detector.report, counts)
            for detector, counts in zip(detectors, frequency_tables)
        ),
    )
    return union_all(
        report.select(
            lit(detector.column).alias("column_name"),
            "value_count",
            "lower_bound",
            "upper_bound",
            "outliers",
        )
        for detector, report in zip(detectors, reports)
    )


def _count_row_occurrences(trips: DataFrame) -> DataFrame:
    return group_equal_rows(trips, GREEN_COLUMNS).agg(count("*").alias("_copies"))


def _count_defects(
    row_counts: DataFrame, checks: Mapping[str, Column], count_column: str
) -> DataFrame:
    occurrences = F.col("_copies")
    count_exprs = {"rows": occurrences, "repeated": occurrences - 1} | {
        check: when(condition, occurrences) for check, condition in checks.items()
    }
    return build_summary_table(
        row_counts,
        ["check_name", count_column],
        [(check, sum_or_zero(expr)) for check, expr in count_exprs.items()],
    )
