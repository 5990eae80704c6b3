"""Green trip cleaning: correct values, impute missing values, repair outliers, then recompute the total.

The order affects the result. Deduplication runs before sign correction, so a trip and its refund are both
kept. ``extra`` is imputed by the source payment type but repaired by the imputed one. The fare regression is
fitted on repaired distances.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flagfall.functions.calendar import Month
from flagfall.operators.columns import (
    absolute_values,
    recompute_total,
    replace_values,
    filter_in_month,
)
from flagfall.operators.duplicates import deduplicate_rows
from flagfall.operators.impute import (
    NUMBER_GAP,
    FillConstant,
    FillGroupMedian,
    FillMode,
)
from flagfall.operators.outliers import (
    RegressionResidualDetector,
    SigmaDetector,
    NonMedianSigmaDetector,
    NonZeroSigmaDetector,
)
from flagfall.operators.repair import (
    ReplaceWithInlierMean,
    ReplaceWithInlierMedian,
    ReplaceWithMedian,
    ReplaceWithMode,
    ReplaceWithInlierRegression,
)
from flagfall.operators.rules import (
    FittedRule,
    apply_rules,
    fit_rules,
    get_input_columns,
    get_required_rules,
)
from flagfall.runtime.scratch import materialize
from flagfall.sources.schemas import GREEN_PICKUP, ROW_ID

# Known typos and their corrections, by column.
TYPO_CORRECTIONS = {
    "payment_type": {"Uknown": "Unknown"},
    "passenger_count": {333.0: 3.0},
}

# The charges that make up the total, in summation order.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)

FILL_RULES = (
    FillConstant("congestion_surcharge", 0.0),
    FillConstant("ehail_fee", 0.0),
    FillGroupMedian("extra", by=("payment_type", "rate_type")),
    FillMode("payment_type"),
    FillMode("passenger_count", gap=NUMBER_GAP),
    FillMode("store_and_fwd_flag"),
)

PASSENGER_REPAIR = ReplaceWithInlierMedian(SigmaDetector("passenger_count", sigmas=4))
MTA_TAX_REPAIR = ReplaceWithMedian(NonMedianSigmaDetector("mta_tax", sigmas=4))
EXTRA_REPAIR = ReplaceWithMedian(
    SigmaDetector("extra", sigmas=3, by=("rate_type", "payment_type"))
)
TIP_REPAIR = ReplaceWithInlierMean(
    SigmaDetector("tip_amount", sigmas=3),
    places=1,
    by=("payment_type",),
    fill_gaps=True,
)
TOLLS_REPAIR = ReplaceWithMode(NonZeroSigmaDetector("tolls_amount", sigmas=3))
DISTANCE_REPAIR = ReplaceWithInlierMean(
    SigmaDetector("trip_distance", sigmas=5), places=2
)
FARE_REPAIR = ReplaceWithInlierRegression(
    RegressionResidualDetector("fare_amount", x="trip_distance", tolerance=0.8),
    places=2,
)

REPAIRS = (
    PASSENGER_REPAIR,
    MTA_TAX_REPAIR,
    EXTRA_REPAIR,
    TIP_REPAIR,
    TOLLS_REPAIR,
    DISTANCE_REPAIR,
    FARE_REPAIR,
)
RULES = (*FILL_RULES, *REPAIRS)


def correct_values(trips: DataFrame) -> DataFrame:
    """Take the absolute value of every measure and correct known typos."""
    return replace_values(absolute_values(trips), TYPO_CORRECTIONS)


def correct_trips(trips: DataFrame, month: Month, stored: bool = False) -> DataFrame:
    """Filter trips to the month, deduplicate them and correct their values.

    Filtering first is safe because duplicates share a pickup time. Set ``stored`` if the input is materialized
    rather than parsed or computed on the fly, so it can be scanned several times to avoid a shuffle.
    """
    return correct_values(
        deduplicate_rows(filter_in_month(trips, GREEN_PICKUP, month), ROW_ID, stored)
    )


def fit_cleaning_rules(
    corrected: DataFrame, scope: Sequence[str] = ()
) -> list[FittedRule]:
    """Fit the imputation and outlier repair rules on corrected trips, separately for each ``scope`` group."""
    return fit_rules(corrected, RULES, scope)


def apply_cleaning(
    corrected: DataFrame, fitted_rules: Sequence[FittedRule]
) -> DataFrame:
    """Apply cleaning rules fitted on this or another dataset, then recompute the totals."""
    return recompute_total(
        apply_rules(corrected, fitted_rules), "total_amount", CHARGES
    )


def fill_and_repair(corrected: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Fit and apply the cleaning rules, materializing the input first so deduplication runs only once."""
    materialized = materialize(corrected)
    return apply_cleaning(materialized, fit_cleaning_rules(materialized, scope))


def clean_trips(trips: DataFrame, month: Month) -> DataFrame:
    """Return the month's trips after correction, imputation and outlier repair."""
    return fill_and_repair(correct_trips(trips, month))


def clean_columns(trips: DataFrame, month: Month, columns: Sequence[str]) -> DataFrame:
    """Return selected columns of :func:`clean_trips`, materializing and fitting only their dependencies."""
    if "total_amount" in columns:
        required_columns = dict.fromkeys(
            name for name in (*columns, *CHARGES) if name != "total_amount"
        )
        return recompute_total(
            clean_columns(trips, month, list(required_columns)), "total_amount", CHARGES
        ).select(*columns)
    corrected = correct_trips(trips, month)
    if rules := get_required_rules(RULES, columns):
        corrected = materialize(
            corrected.select(sorted({*columns, *get_input_columns(rules)}))
        )
    return apply_rules(corrected, fit_rules(corrected, rules)).select(*columns)


def absolute_fares(trips: DataFrame) -> DataFrame:
    """Take absolute values and drop trips missing a distance or fare, for fare regression before cleaning."""
    return absolute_values(trips).dropna(subset=["trip_distance", "fare_amount"])
