"""Feature engineering for cleaned green trips: binning, week features, one-hot encoding and location labels."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flagfall.functions.calendar import Month, iso_week, week_range
from flagfall.functions.names import col, cols
from flagfall.operators.binning import EqualWidthBins, fit_bins
from flagfall.operators.encode import (
    OrdinalEncoder,
    Indicators,
    SharedLabels,
    indicator_columns,
    indicator_names_from_categories,
    active_indicator_names,
)
from flagfall.operators.impute import FillConstant, FillMode
from flagfall.operators.lookup import Lookup
from flagfall.operators.reshape import split_generated_code
from flagfall.operators.rules import (
    AuditEntry,
    FittedRule,
    apply_rules,
    get_audit_entries,
    fit_rules,
)
from flagfall.operators.statistics import Statistics
from flagfall.plans.geocoding import add_trip_coordinates, get_distinct_locations
from flagfall.plans.green_cleaning import (
    FILL_RULES,
    apply_cleaning,
    correct_trips,
    fit_cleaning_rules,
)
from flagfall.runtime.concurrency import run_concurrently
from flagfall.runtime.scratch import checkpoint, materialize
from flagfall.sources.schemas import GREEN_PICKUP, ROUTE_KEY, ROW_ID

# Bin labels and flag values, ordered by their encoded value.
DISTANCE_RANGES = EqualWidthBins(
    "trip_distance", ("Short", "Medium", "Long", "Very Long", "Extremely Long")
)
TOTAL_RANGES = EqualWidthBins(
    "total_amount", ("Very Low", "Low", "Medium", "High", "Very High")
)
FLAG_CODES = OrdinalEncoder("store_and_fwd_flag", ("N", "Y"))

RANGES = (DISTANCE_RANGES, TOTAL_RANGES)
CODE_RULES = (*RANGES, FLAG_CODES)
CATEGORIES = ("payment_type", "rate_type", "trip_type", "vendor")


@dataclass(frozen=True)
class PreparedTrips:
    """A month's ``cleaned`` trips with their fitted rules, encoders and lookups. ``row_ids`` is cheap to read."""

    row_ids: DataFrame
    cleaned: DataFrame
    cleaning: Sequence[FittedRule]
    codes: Sequence[FittedRule]
    labels: SharedLabels
    coordinates: Lookup | None
    indicators: Indicators | None

    @property
    def audit(self) -> list[AuditEntry]:
        return get_audit_entries([*self.cleaning, *self.codes])

    def encoded(self, subset: DataFrame | None = None) -> DataFrame:
        """Encode the cleaned trips, or a ``subset`` of them, adding features and any available coordinates."""
        with_features = add_week_features(
            apply_rules(self.cleaned if subset is None else subset, self.codes)
        )
        enriched = self.labels.apply(with_features, ROUTE_KEY)
        if self.coordinates:
            enriched = add_trip_coordinates(enriched, self.coordinates)
        if not self.indicators:
            return collapse_categories(enriched)
        return self.indicators.apply(
            enriched, before=enriched.columns[len(with_features.columns) :]
        )


def add_week_features(trips: DataFrame) -> DataFrame:
    """Add the pickup's ISO ``week_number``, and that week's first and last day as ``date_range``."""
    return trips.withColumns(
        {
            "week_number": iso_week(col(GREEN_PICKUP)),
            "date_range": week_range(col(GREEN_PICKUP)),
        }
    )


def prepare_trips(
    trips: DataFrame,
    month: Month,
    geocode: Callable[[DataFrame], Lookup] | None = None,
    folded: bool = False,
    stored: bool = False,
) -> PreparedTrips:
    """Clean a month of raw trips and fit the bins, one-hot encoder and location label encoder.

    ``geocode`` receives the same distinct locations as the label encoder. If ``folded`` is set, no one-hot encoder
    is fitted and encoded rows use the :func:`collapse_indicators` format. Input that is not already ``stored`` as
    Parquet is materialized first, because deduplication takes several passes.
    """
    spark = trips.sparkSession
    trips = trips if stored else materialize(trips)
    corrected = materialize(correct_trips(trips, month, stored=True))

    def clean_and_fit_encoders() -> (
        tuple[DataFrame, list[FittedRule], list[FittedRule]]
    ):
        cleaning_rules = fit_cleaning_rules(corrected)
        cleaned = split_generated_code(apply_cleaning(corrected, cleaning_rules))
        return (
            cleaned,
            cleaning_rules,
            [*fit_bins(cleaned, RANGES), FLAG_CODES.fit(cleaned)],
        )

    def fit_labels_and_geocode() -> list:
        locations = checkpoint(get_distinct_locations(corrected)).frame
        return run_concurrently(
            spark,
            lambda: SharedLabels.of(locations),
            lambda: geocode(locations) if geocode else None,
        )

    # Cleaning never adds or removes a category or location, so their encoders can be fitted concurrently with it.
    cleaned_and_rules, labels_and_coordinates, indicators = run_concurrently(
        spark,
        clean_and_fit_encoders,
        fit_labels_and_geocode,
        lambda: None if folded else Indicators.fit(corrected, CATEGORIES),
    )
    return PreparedTrips(
        corrected.select(ROW_ID),
        *cleaned_and_rules,
        *labels_and_coordinates,
        indicators
    )


def compute_audit_entries(trips: DataFrame, month: Month) -> list[AuditEntry]:
    """Return the same audit entries as :func:`prepare_trips`, computing only the modes they require."""
    fill_rules = [
        rule for rule in FILL_RULES if isinstance(rule, (FillConstant, FillMode))
    ]
    encoding_entries = [
        entry for rule in CODE_RULES for entry in rule.audit(Statistics())
    ]
    return (
        get_audit_entries(fit_rules(correct_trips(trips, month), fill_rules))
        + encoding_entries
    )


def collapse_indicators(encoded: DataFrame) -> DataFrame:
    """Replace the one-hot columns with a single ``indicators`` column naming those that are set."""
    indicators = indicator_columns(encoded, CATEGORIES)
    other_columns = cols(name for name in encoded.columns if name not in indicators)
    return encoded.select(
        *other_columns, active_indicator_names(indicators).alias("indicators")
    )


def collapse_categories(trips: DataFrame) -> DataFrame:
    """Build the :func:`collapse_indicators` output directly from the categorical columns, without one-hot encoding."""
    return trips.withColumn(
        "indicators", indicator_names_from_categories(CATEGORIES)
    ).drop(*CATEGORIES)
