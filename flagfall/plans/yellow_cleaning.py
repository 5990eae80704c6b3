"""Yellow trip cleaning: deduplicate, fill nulls in non-timestamp columns and add three calendar features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from flagfall.functions.calendar import day_type, minutes_between, week_of_month
from flagfall.operators.columns import columns_of_type
from flagfall.operators.duplicates import keep_greatest
from flagfall.operators.encode import FrequencyCodes
from flagfall.operators.impute import fill_numbers, fill_text
from flagfall.operators.profile import compute_null_rates
from flagfall.runtime.literal import create_literal_df
from flagfall.sources.schemas import YELLOW_DROPOFF, YELLOW_PICKUP, YELLOW_TRIP_KEY


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate by trip key. The input is unordered, so the greatest row per key is kept for determinism."""
    return keep_greatest(trips, YELLOW_TRIP_KEY)


def fill_gaps(trips: DataFrame) -> DataFrame:
    """Replace missing numeric values with 0, and missing or unknown strings with ``Unknown``."""
    return fill_text(fill_numbers(trips))


def add_features(trips: DataFrame) -> DataFrame:
    """Add the trip duration in minutes, the day type (``Weekend`` or ``Weekday``) and the week of the month."""
    pickup = col(YELLOW_PICKUP)
    return trips.withColumns(
        {
            "trip_duration_m": minutes_between(pickup, col(YELLOW_DROPOFF)),
            "is_weekend": day_type(pickup),
            "week_number": week_of_month(pickup),
        }
    )


def clean_trips(trips: DataFrame, last_column: str | None = None) -> DataFrame:
    """Deduplicate trips, fill missing values and add features, without filtering by month.

    Pass ``last_column`` to prune the non-key columns after it, so they are not read or shuffled. Rows are
    compared in schema order, so pruning later columns does not affect the values kept for earlier ones.
    """
    if last_column:
        trailing_columns = trips.columns[trips.columns.index(last_column) + 1 :]
        trips = trips.drop(
            *(name for name in trailing_columns if name not in YELLOW_TRIP_KEY)
        )
    return add_features(fill_gaps(distinct_trips(trips)))


def fit_codes(cleaned_trips: DataFrame) -> FrequencyCodes:
    """Fit a frequency-ordered label encoder on all string columns."""
    return FrequencyCodes.fit(cleaned_trips, columns_of_type(cleaned_trips, StringType))


def missing_report(trips: DataFrame) -> DataFrame:
    """Compute each column's null rate before and after imputation (``missing_pct_after``) in a single scan.

    Imputation depends only on column type, so filling an all-null row shows which columns keep their nulls.
    """
    null_row_df = create_literal_df(
        trips.sparkSession, [[None] * len(trips.columns)], trips.schema.toNullable()
    )
    unfilled_columns = [
        name
        for name, value in fill_gaps(null_row_df).first().asDict().items()
        if value is None
    ]
    missing_pct_after = col("missing_pct") * col("column_name").isin(
        unfilled_columns
    ).cast("int")
    return compute_null_rates(trips).withColumn("missing_pct_after", missing_pct_after)
