"""Analytical queries on a month of green trips. Each takes the loaded table or just the columns it needs."""

from datetime import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    desc,
    desc_nulls_last,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
)

from flagfall.functions.calendar import in_daily_window, is_weekend
from flagfall.functions.geo import extract_city
from flagfall.functions.names import col
from flagfall.operators.encode import label_from_indicators
from flagfall.operators.impute import UNKNOWN
from flagfall.operators.lookup import Lookup
from flagfall.operators.ordering import top_rows
from flagfall.plans.green_encoding import DISTANCE_RANGES, TOTAL_RANGES
from flagfall.runtime.literal import create_literal_df
from flagfall.sources.schemas import GREEN_PICKUP, ROW_ID

# Report label for each one-hot column. Rows with none of them set are reported as unknown.
PAYMENT_LABELS = {
    "payment_type_cash": "Cash",
    "payment_type_credit_card": "Credit Card",
    "payment_type_no_charge": "No Charge",
    "payment_type_dispute": "Dispute",
}
TRIP_TYPE_LABELS = {
    "trip_type_dispatch": "Dispatch",
    "trip_type_street-hail": "Street Hail",
}

# The end is exclusive, so 18:01 includes the whole 18:00 minute.
LATE_AFTERNOON = (time(16, 0), time(18, 1))
LONGEST_TRIPS_LIMIT = 20


def longest_trips(trips: DataFrame, count: int = LONGEST_TRIPS_LIMIT) -> DataFrame:
    """Return the longest trips with all columns and their ``position``, breaking ties by lowest row ID."""
    return top_rows(trips, count, [desc_nulls_last("trip_distance"), ROW_ID])


def fare_by_payment(trips: DataFrame) -> DataFrame:
    """Return the mean fare per payment type, decoding the type from its one-hot columns."""
    payment_type = label_from_indicators(trips, PAYMENT_LABELS, UNKNOWN)
    return trips.groupBy(payment_type.alias("payment_type")).agg(
        avg("fare_amount").alias("average_fare_amount")
    )


def city_tip_extremes(trips: DataFrame) -> DataFrame:
    """Return the pickup cities that tip ``most`` and ``least`` on average, breaking ties alphabetically."""
    valid_trips = trips.dropna(subset=["pu_location", "tip_amount"])
    tips_by_city = valid_trips.groupBy(
        extract_city(F.col("pu_location")).alias("city")
    ).agg(avg("tip_amount").alias("average_tip"))
    extremes = [
        min_by(
            struct(lit(extreme).alias("extreme"), "city", "average_tip"),
            struct(sort_key, "city"),
        )
        for extreme, sort_key in (
            ("most", -F.col("average_tip")),
            ("least", F.col("average_tip")),
        )
    ]
    return tips_by_city.agg(array_compact(array(*extremes)).alias("extremes")).select(
        inline("extremes")
    )


def busiest_weekend_destination(trips: DataFrame) -> DataFrame:
    """Return the most frequent destination for Saturday and Sunday pickups, including unknown locations."""
    weekend_trips = trips.filter(
        is_weekend(col(GREEN_PICKUP)) & F.col("do_location").isNotNull()
    )
    counts = weekend_trips.groupBy("do_location").agg(F.count("*").alias("trip_count"))
    return counts.orderBy(desc("trip_count"), "do_location").limit(1)


def longest_trip_type(trips: DataFrame) -> DataFrame:
    """Return the trip type with the highest mean distance, decoding the type from its one-hot columns."""
    trip_type = label_from_indicators(trips, TRIP_TYPE_LABELS, UNKNOWN)
    mean_distances = trips.groupBy(trip_type.alias("trip_type")).agg(
        avg("trip_distance").alias("average_trip_distance")
    )
    return (
        mean_distances.dropna()
        .orderBy(desc("average_trip_distance"), "trip_type")
        .limit(1)
    )


def fare_in_daily_window(
    trips: DataFrame, window: tuple[time, time] = LATE_AFTERNOON
) -> DataFrame:
    """Return the mean fare for pickups in a time-of-day window (start inclusive, end exclusive)."""
    trips_in_window = trips.filter(in_daily_window(col(GREEN_PICKUP), *window))
    return trips_in_window.agg(avg("fare_amount").alias("average_fare_amount"))


def distance_total_grid(trips: DataFrame) -> DataFrame:
    """Count trips for every pair of distance and total amount bins, with their ``share`` of the distance bin."""
    bin_columns = [DISTANCE_RANGES.output, TOTAL_RANGES.output]
    bin_pairs = [
        (distance_bin, total_bin, distance_label, total_label)
        for distance_bin, distance_label in enumerate(DISTANCE_RANGES.labels)
        for total_bin, total_label in enumerate(TOTAL_RANGES.labels)
    ]
    schema = f"{bin_columns[0]} int, {bin_columns[1]} int, distance_label string, total_label string"
    # Aggregate first, or the join would push null filters on both keys down through the whole cleaning plan.
    counts = Lookup.of(
        trips.groupBy(bin_columns).agg(F.count("*").alias("trips")), bin_columns
    )
    grid = counts.attach(
        create_literal_df(trips.sparkSession, bin_pairs, schema)
    ).fillna({"trips": 0})
    return grid.withColumn(
        "share",
        try_divide("trips", F.sum("trips").over(Window.partitionBy(bin_columns[0]))),
    )


REPORTS = {
    "longest_trips": longest_trips,
    "fare_by_payment": fare_by_payment,
    "city_tip_extremes": city_tip_extremes,
    "busiest_weekend_destination": busiest_weekend_destination,
    "longest_trip_type": longest_trip_type,
    "late_afternoon_fare": fare_in_daily_window,
    "distance_total_grid": distance_total_grid,
}
