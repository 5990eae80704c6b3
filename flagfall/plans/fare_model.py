"""Fare prediction from distance, duration and rate type rather than from distance alone.

The model mirrors the meter: a base fare plus a price per mile and per minute, with one tariff per rate type.
Raw fares contain extreme outliers, so it minimizes absolute error using iteratively reweighted least squares.
The trips are scanned once, into a frequency table of rounded features that every iteration reuses.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, when

from flagfall.functions.calendar import Month, timestamp_ntz_literal, minutes_between
from flagfall.functions.numeric import is_true, round_half_even
from flagfall.operators.aggregates import weighted_least_squares
from flagfall.operators.columns import filter_in_month
from flagfall.operators.statistics import Statistics
from flagfall.operators.tally import build_frequency_table
from flagfall.plans.evaluation import Evaluation, write_evaluation
from flagfall.plans.green_cleaning import FARE_REPAIR
from flagfall.runtime.concurrency import run_concurrently
from flagfall.sources.schemas import GREEN_DROPOFF, GREEN_PICKUP, ROW_ID

# A duration or distance outside these limits is treated as invalid and imputed from the other at a typical speed.
VALID_MINUTES_RANGE = (0.5, 240.0)
MAX_MILES = 300.0
MAX_MILES_PER_MINUTE = 1.25
DEFAULT_MINUTES_PER_MILE = 4.5
DEFAULT_MILES = 3.0

ITERATIONS = 5
# Residuals below this amount get equal weight, which avoids division by zero when reweighting.
NEGLIGIBLE_ERROR = 0.25
MIN_TRIPS_PER_TARIFF = 20


@dataclass(frozen=True)
class FareModel:
    """Tariff coefficients per rate type, with an ``overall`` fallback for null, unseen or rare rate types."""

    overall: Statistics
    by_rate_type: Statistics

    @classmethod
    def fit(cls, trips: DataFrame) -> "FareModel":
        rounded_features = {
            "_miles": round_half_even(col("_miles"), 1),
            "_minutes": round_half_even(col("_minutes"), 0),
        }
        counts = build_frequency_table(
            _with_distance_and_duration(trips).withColumns(rounded_features),
            ["rate_type", *rounded_features, "fare_amount"],
        )
        tasks = (partial(_fit_tariffs, counts, by) for by in ((), ("rate_type",)))
        return cls(*run_concurrently(trips.sparkSession, *tasks))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_fare``, which is never null or negative."""
        rate_type_fare = when(
            self.by_rate_type["points"] >= MIN_TRIPS_PER_TARIFF,
            _predict_fare(self.by_rate_type),
        )
        prediction = greatest(
            coalesce(rate_type_fare, _predict_fare(self.overall)), lit(0.0)
        ).alias("predicted_fare")
        return self.by_rate_type.attach(_with_distance_and_duration(trips)).select(
            *trips.columns, prediction
        )


def evaluate_fare_model(
    trips: DataFrame, month: Month, holdout_start: date, output_path: str
) -> Evaluation:
    """Train on the month's trips before ``holdout_start`` and evaluate on the rest against a distance-only baseline."""
    paid_trips = filter_in_month(trips, GREEN_PICKUP, month).filter(
        (col("trip_distance") > 0) & (col("fare_amount") > 0)
    )
    is_train = col(GREEN_PICKUP) < timestamp_ntz_literal(holdout_start.isoformat())
    train_df = paid_trips.filter(is_train)
    detector = FARE_REPAIR.detector
    model, baseline = run_concurrently(
        trips.sparkSession,
        partial(FareModel.fit, train_df),
        partial(detector.fit, train_df),
    )

    holdout_df = model.predict(
        paid_trips.filter(~is_train & baseline["slope"].isNotNull())
    )
    predictions = holdout_df.select(
        ROW_ID,
        "fare_amount",
        "predicted_fare",
        detector.prediction(baseline).alias("line_fare"),
    )
    metrics = {
        "trips": count("*"),
        "model_mean_absolute_error": avg(
            F.abs(col("fare_amount") - col("predicted_fare"))
        ),
        "line_mean_absolute_error": avg(F.abs(col("fare_amount") - col("line_fare"))),
    }
    return write_evaluation(predictions, metrics, output_path)


def _with_distance_and_duration(trips: DataFrame) -> DataFrame:
    """Add non-null ``_miles`` and ``_minutes`` columns, imputing missing or implausible values."""
    duration = minutes_between(col(GREEN_PICKUP), col(GREEN_DROPOFF))
    distance = col("trip_distance")
    minutes = col("_minutes")
    exceeds_max_speed = is_true(distance > (minutes + 1) * MAX_MILES_PER_MINUTE)
    miles = when(distance.between(0, MAX_MILES) & ~exceeds_max_speed, distance)
    return (
        trips.withColumn("_minutes", duration)
        .withColumn("_minutes", when(minutes.between(*VALID_MINUTES_RANGE), minutes))
        .withColumn(
            "_miles",
            coalesce(miles, minutes / DEFAULT_MINUTES_PER_MILE, lit(DEFAULT_MILES)),
        )
        .withColumn(
            "_minutes", coalesce(minutes, col("_miles") * DEFAULT_MINUTES_PER_MILE)
        )
    )


def _predict_fare(tariff: Statistics) -> Column:
    """Return the fare predicted by ``tariff``, or null if extreme fares caused an overflow during fitting."""
    fare = (
        tariff["base"]
        + tariff["per_a"] * col("_miles")
        + tariff["per_b"] * col("_minutes")
    )
    return when(F.abs(fare) < float("inf"), fare)


def _fit_tariffs(counts: DataFrame, by: tuple[str, ...]) -> Statistics:
    """Fit a tariff per ``by`` group. Zero initialization downweights extreme fares from the first iteration."""
    tariff = Statistics.of(base=0.0, per_a=0.0, per_b=0.0)
    for _ in range(ITERATIONS):
        weight = 1 / greatest(
            F.abs(col("fare_amount") - _predict_fare(tariff)), lit(NEGLIGIBLE_ERROR)
        )
        coefficients = weighted_least_squares(
            tariff.attach(counts), "fare_amount", "_miles", "_minutes", weight, by
        )
        tariff = Statistics().including(coefficients, by)
    return tariff
