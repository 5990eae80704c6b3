"""Queries that compare the green and yellow fleets."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.plans import fleets
from flagfall.queries.inputs import MONTH, green_trips, yellow_trips


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates and duplicates by trip key for both fleets."""
    return fleets.build_duplicate_report(
        green_trips(spark, data_dir), yellow_trips(spark, data_dir)
    )


def fleet_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and mileage by week and pickup city for both fleets."""
    return fleets.build_weekly_summary(
        green_trips(spark, data_dir), yellow_trips(spark, data_dir), MONTH
    )
