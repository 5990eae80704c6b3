"""Reports comparing the green and yellow taxi fleets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from flagfall.functions.calendar import Month, week_start
from flagfall.functions.geo import extract_city
from flagfall.functions.numeric import sum_or_zero
from flagfall.operators.columns import filter_in_month
from flagfall.operators.duplicates import count_row_and_key_duplicates
from flagfall.operators.reshape import union_all
from flagfall.operators.sketches import estimate_distinct, find_frequent_keys
from flagfall.operators.tally import OCCURRENCES
from flagfall.sources.schemas import GREEN_TRIP_KEY, ROUTE_KEY, ROW_ID, YELLOW_TRIP_KEY

TRIP_KEYS = {"green": GREEN_TRIP_KEY, "yellow": YELLOW_TRIP_KEY}
MIN_ROUTE_SHARE = 0.002


def build_duplicate_report(green_df: DataFrame, yellow_df: DataFrame) -> DataFrame:
    """Count each fleet's redundant rows: exact duplicates (``whole_row``) and duplicates by key (``trip_key``)."""
    duplicate_counts = union_all(
        count_row_and_key_duplicates(trips, TRIP_KEYS[fleet]).select(
            lit(fleet).alias("fleet"), "*"
        )
        for fleet, trips in _by_fleet(green_df, yellow_df).items()
    )
    match_rule = when(col("by_key"), "trip_key").otherwise("whole_row")
    return duplicate_counts.withColumn("by_key", match_rule).withColumnRenamed(
        "by_key", "match_rule"
    )


def estimate_column_cardinality(green_df: DataFrame, yellow_df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count per fleet, to show whether it can be one-hot encoded."""
    return union_all(
        estimate_distinct(trips, trips.columns).select(lit(fleet).alias("fleet"), "*")
        for fleet, trips in _by_fleet(green_df, yellow_df).items()
    )


def find_frequent_routes(
    green_df: DataFrame, yellow_df: DataFrame, min_share: float = MIN_ROUTE_SHARE
) -> DataFrame:
    """Return the routes with at least ``min_share`` of both fleets' combined rows, excluding null locations."""
    routes = green_df.select(*ROUTE_KEY).union(yellow_df.select(*ROUTE_KEY)).dropna()
    return find_frequent_keys(routes, ROUTE_KEY, min_share).withColumnRenamed(
        OCCURRENCES, "estimated_trips"
    )


def build_weekly_summary(
    green_df: DataFrame, yellow_df: DataFrame, month: Month
) -> DataFrame:
    """Return each fleet's trip count and miles per week and pickup city, with the green fleet's share of trips."""
    all_trips = union_all(
        trips.select(*TRIP_KEYS[fleet], lit(fleet)).toDF(
            "pickup", "dropoff", *ROUTE_KEY, "trip_distance", "fleet"
        )
        for fleet, trips in _by_fleet(green_df, yellow_df).items()
    )
    distinct_trips = (
        filter_in_month(all_trips, "pickup", month)
        .dropna(subset=["pu_location"])
        .distinct()
    )
    miles = F.abs("trip_distance")
    fleet_filters = {fleet: col("fleet") == fleet for fleet in TRIP_KEYS}
    return (
        distinct_trips.groupBy(
            week_start(col("pickup")).alias("week_start"),
            extract_city(col("pu_location")).alias("city"),
        )
        .agg(
            *(
                count_if(in_fleet).alias(f"{fleet}_count")
                for fleet, in_fleet in fleet_filters.items()
            ),
            *(
                sum_or_zero(when(in_fleet, miles)).alias(f"{fleet}_miles")
                for fleet, in_fleet in fleet_filters.items()
            ),
        )
        .withColumn(
            "green_share",
            col("green_count") / (col("green_count") + col("yellow_count")),
        )
    )


def _by_fleet(green_df: DataFrame, yellow_df: DataFrame) -> dict[str, DataFrame]:
    return {"green": green_df.drop(ROW_ID), "yellow": yellow_df}
