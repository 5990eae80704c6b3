"""Analytical queries on cleaned yellow trips, before encoding."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    dayofmonth,
    desc,
    when,
)

from flagfall.functions.calendar import is_weekend
from flagfall.operators.impute import UNKNOWN
from flagfall.operators.ordering import with_row_number, with_rank
from flagfall.operators.reshape import build_summary_table
from flagfall.sources.schemas import ROUTE_KEY, YELLOW_PICKUP


def fare_by_payment(trips: DataFrame) -> DataFrame:
    """Return the average fare per payment type. Misspelled types are grouped separately."""
    return trips.groupBy("payment_type").agg(avg("fare_amount").alias("average_fare"))


def distance_by_weekend(trips: DataFrame) -> DataFrame:
    """Return the average trip distance for weekdays and weekends."""
    return trips.groupBy("is_weekend").agg(
        avg("trip_distance").alias("average_distance")
    )


def trips_by_day_of_month(trips: DataFrame) -> DataFrame:
    """Rank days of the month by descending trip count. Trips from all months in the input are counted."""
    day = dayofmonth(col(YELLOW_PICKUP).cast("date")).alias("day_of_month")
    counts = trips.groupBy(day).agg(count("*").alias("trip_count"))
    return with_row_number(
        counts, "position", [desc("trip_count"), asc_nulls_last("day_of_month")]
    )


def total_for_groups(trips: DataFrame, passenger_threshold: int = 2) -> DataFrame:
    """Return the average total amount for trips with more than ``passenger_threshold`` passengers."""
    return trips.filter(col("passenger_count") > passenger_threshold).agg(
        avg("total_amount").alias("average_total")
    )


def tip_single_vs_multiple(trips: DataFrame) -> DataFrame:
    """Return the average tip for single- and multi-passenger trips. Both rows are always present."""
    passenger_count = col("passenger_count")
    conditions = {"Single": passenger_count == 1, "Multiple": passenger_count > 1}
    rows = [
        (label, avg(when(condition, col("tip_amount"))))
        for label, condition in conditions.items()
    ]
    return build_summary_table(trips, ["passenger_type", "average_tip"], rows)


def weekend_routes(trips: DataFrame) -> DataFrame:
    """Rank weekend routes between known locations by trip count; ``route_rank`` 1 is the most frequent."""
    has_known_locations = (col("pu_location") != UNKNOWN) & (
        col("do_location") != UNKNOWN
    )
    routes = trips.filter(is_weekend(col(YELLOW_PICKUP)) & has_known_locations).groupBy(
        *ROUTE_KEY
    )
    return with_rank(
        routes.agg(count("*").alias("trip_count")), "route_rank", "trip_count"
    )


REPORTS = {
    "fare_by_payment": fare_by_payment,
    "distance_by_weekend": distance_by_weekend,
    "trips_by_day_of_month": trips_by_day_of_month,
    "total_for_groups": total_for_groups,
    "tip_single_vs_multiple": tip_single_vs_multiple,
    "weekend_routes": weekend_routes,
}
