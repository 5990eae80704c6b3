"""Analytical queries on the month's cleaned green trips. Each query cleans only the columns it reads."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.binning import fit_bins
from flagfall.operators.encode import Indicators
from flagfall.operators.geocode import geocode_locations
from flagfall.operators.ordering import row_index_of
from flagfall.operators.rules import apply_rules
from flagfall.plans import dashboard, green_analyses
from flagfall.plans.geocoding import add_trip_coordinates, get_distinct_locations
from flagfall.plans.green_batch import TableNames, run_green_batch
from flagfall.plans.green_cleaning import clean_columns
from flagfall.plans.green_encoding import RANGES, prepare_trips
from flagfall.plans.warehouse_report import run_warehouse_report
from flagfall.queries.inputs import (
    MONTH,
    geocoder,
    green_trips,
    read_cached_coordinates,
    create_cache,
    create_warehouse,
)
from flagfall.queries.jobs import OUTPUT_COLUMNS
from flagfall.runtime.concurrency import run_concurrently
from flagfall.runtime.scratch import checkpoint, new_scratch_path
from flagfall.sources.schemas import GREEN_PICKUP, ROUTE_KEY, ROW_ID
from flagfall.sources.tables import table_path


def longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 longest trips as the monthly job would load them, encoding and geocoding only those rows."""
    prepared = prepare_trips(
        green_trips(spark, data_dir), MONTH, folded=True, stored=True
    )
    top_trips = checkpoint(green_analyses.longest_trips(prepared.cleaned)).frame
    index_col, coordinates = run_concurrently(
        spark,
        lambda: row_index_of(
            prepared.row_ids,
            ROW_ID,
            [row[ROW_ID] for row in top_trips.select(ROW_ID).collect()],
        ),
        lambda: geocode_locations(
            get_distinct_locations(top_trips),
            read_cached_coordinates(spark, data_dir),
            geocoder(spark, data_dir),
        ),
    )
    enriched_trips = add_trip_coordinates(
        prepared.encoded(top_trips), coordinates
    ).withColumn("index", index_col)
    return enriched_trips.select("position", *OUTPUT_COLUMNS)


def fare_by_payment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare per payment type."""
    trips = _load_cleaned_trips(spark, data_dir, "payment_type", "fare_amount")
    return green_analyses.fare_by_payment(
        Indicators.named("payment_type", green_analyses.PAYMENT_LABELS).apply(trips)
    )


def city_tip_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup cities with the highest and lowest mean tip."""
    return green_analyses.city_tip_extremes(
        _load_cleaned_trips(spark, data_dir, "pu_location", "tip_amount")
    )


def busiest_weekend_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent weekend destination."""
    return green_analyses.busiest_weekend_destination(
        _load_cleaned_trips(spark, data_dir, GREEN_PICKUP, "do_location")
    )


def longest_trip_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip type with the highest mean distance."""
    trips = _load_cleaned_trips(spark, data_dir, "trip_type", "trip_distance")
    return green_analyses.longest_trip_type(
        Indicators.named("trip_type", green_analyses.TRIP_TYPE_LABELS).apply(trips)
    )


def late_afternoon_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare for pickups between 16:00 and 18:00."""
    return green_analyses.fare_in_daily_window(
        _load_cleaned_trips(spark, data_dir, GREEN_PICKUP, "fare_amount")
    )


def green_warehouse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and the seven results above from the monthly job's persisted tables.

    The job runs twice under different catalog names, so the second run can rely only on the first run's files.
    """
    source_path = table_path(data_dir, "green_trips")
    output_path = new_scratch_path(spark, "green_batch")
    for _ in range(2):
        warehouse = create_warehouse(spark, f"{output_path}/tables")
        run_green_batch(
            spark,
            MONTH,
            source_path,
            output_path,
            create_cache(spark, data_dir),
            warehouse,
        )
    return run_warehouse_report(
        warehouse, TableNames.of(MONTH), f"{output_path}/answers"
    )


def distance_total_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate distance bins and total amount bins to show where totals are high for the distance."""
    trips = _load_cleaned_trips(spark, data_dir, "trip_distance", "total_amount")
    return green_analyses.distance_total_grid(
        apply_rules(trips, fit_bins(trips, RANGES))
    )


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 routes by trip count."""
    return dashboard.busiest_routes(_load_cleaned_trips(spark, data_dir, *ROUTE_KEY))


def averages_by_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tip and mean total amount per passenger count."""
    trips = _load_cleaned_trips(
        spark, data_dir, "passenger_count", "tip_amount", "total_amount"
    )
    return dashboard.averages_by_passenger_count(trips)


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by day of the week."""
    return dashboard.trips_by_weekday(
        _load_cleaned_trips(spark, data_dir, GREEN_PICKUP)
    ).drop("weekday")


def distance_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean distance for weekdays and weekends."""
    return dashboard.distance_by_day_type(
        _load_cleaned_trips(spark, data_dir, GREEN_PICKUP, "trip_distance")
    )


def _load_cleaned_trips(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return clean_columns(green_trips(spark, data_dir), MONTH, columns)
