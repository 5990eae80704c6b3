"""Datasets for the dashboard of cleaned green trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, concat_ws, count, desc, lit

from flagfall.functions.calendar import day_name, day_type, weekday
from flagfall.functions.names import col
from flagfall.operators.ordering import top_rows, with_row_number
from flagfall.operators.reshape import union_all
from flagfall.runtime.concurrency import run_concurrently
from flagfall.sources.schemas import GREEN_PICKUP, ROUTE_KEY

TOP_ROUTES_LIMIT = 10


def busiest_routes(trips: DataFrame, limit: int = TOP_ROUTES_LIMIT) -> DataFrame:
    """Return the top routes by trip count, breaking ties by pickup then drop-off. Null locations are excluded."""
    route_counts = (
        trips.dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("trip_count"))
    )
    top_routes = top_rows(route_counts, limit, [desc("trip_count"), *ROUTE_KEY])
    return top_routes.select(
        "position",
        *ROUTE_KEY,
        concat_ws(" to ", *ROUTE_KEY).alias("route"),
        "trip_count"
    )


def averages_by_passenger_count(trips: DataFrame) -> DataFrame:
    """Return the mean tip and the mean total amount (as ``average_fare``) per passenger count."""
    return (
        trips.dropna(subset=["passenger_count"])
        .groupBy("passenger_count")
        .agg(
            avg("tip_amount").alias("average_tip"),
            avg("total_amount").alias("average_fare"),
        )
    )


def trips_by_weekday(trips: DataFrame) -> DataFrame:
    """Return the ``trip_count`` per ``weekday`` (0 is Monday), with the day name as ``day_of_week``."""
    counts = trips.groupBy(weekday(col(GREEN_PICKUP)).alias("weekday")).agg(
        count("*").alias("trip_count")
    )
    return counts.select(
        "weekday", day_name(F.col("weekday")).alias("day_of_week"), "trip_count"
    )


def distance_by_day_type(trips: DataFrame) -> DataFrame:
    """Return the mean trip distance for weekdays and for weekends."""
    grouped = trips.groupBy(day_type(col(GREEN_PICKUP)).alias("day_type"))
    return grouped.agg(avg("trip_distance").alias("average_distance"))


def build_dashboard_points(trips: DataFrame) -> DataFrame:
    """Union all five datasets, with one row per data point: ``dataset``, ``position``, its label and ``value``."""
    by_passengers, by_weekday, by_day_type = run_concurrently(
        trips.sparkSession,
        lambda: with_row_number(
            averages_by_passenger_count(trips), "position", ["passenger_count"]
        ),
        lambda: with_row_number(trips_by_weekday(trips), "position", ["weekday"]),
        lambda: with_row_number(distance_by_day_type(trips), "position", ["day_type"]),
    )
    return union_all(
        [
            _select_points(
                "routes", busiest_routes(trips), "trip_count", label=F.col("route")
            ),
            _select_points(
                "tip_by_passengers",
                by_passengers,
                "average_tip",
                passengers=F.col("passenger_count"),
            ),
            _select_points(
                "total_by_passengers",
                by_passengers,
                "average_fare",
                passengers=F.col("passenger_count"),
            ),
            _select_points(
                "trips_by_weekday", by_weekday, "trip_count", label=F.col("day_of_week")
            ),
            _select_points(
                "distance_by_day_type",
                by_day_type,
                "average_distance",
                label=F.col("day_type"),
            ),
        ]
    )


def _select_points(
    dataset_name: str,
    df: DataFrame,
    value_column: str,
    label: Column | None = None,
    passengers: Column | None = None,
) -> DataFrame:
    return df.select(
        lit(dataset_name).alias("dataset"),
        "position",
        lit(label).cast("string").alias("label"),
        lit(passengers).cast("double").alias("passenger_count"),
        F.col(value_column).cast("double").alias("value"),
    )
