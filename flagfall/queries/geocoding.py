"""Geocoding queries for raw green trips. Cache misses fall back to recorded geocoder responses."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.geocode import geocode_locations
from flagfall.plans import geocoding
from flagfall.queries.inputs import (
    geocoder,
    green_trips,
    read_cached_coordinates,
    create_cache,
)
from flagfall.runtime.scratch import new_scratch_path
from flagfall.sources.coordinate_cache import CoordinateCache
from flagfall.sources.geocoders import recorded_retries
from flagfall.sources.schemas import ROUTE_KEY, ROW_ID
from flagfall.sources.tables import read_table


def add_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup and dropoff coordinates of each trip."""
    trips = green_trips(spark, data_dir).select(ROW_ID, *ROUTE_KEY)
    coordinates = geocode_locations(
        geocoding.get_distinct_locations(trips),
        read_cached_coordinates(spark, data_dir),
        geocoder(spark, data_dir),
    )
    return geocoding.add_trip_coordinates(trips, coordinates).drop(*ROUTE_KEY)


def location_cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert trip locations and return the saved cache, with new entries flagged ``is_new``."""
    return geocoding.refresh_cache(
        create_cache(spark, data_dir), green_trips(spark, data_dir)
    )


def retry_failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the cache, retry failed lookups stored as (0, 0), and return each entry with its outcome."""
    cache_path = new_scratch_path(spark, "coordinates")
    create_cache(spark, data_dir, cache_path).update(
        geocoding.get_distinct_locations(green_trips(spark, data_dir))
    )
    retry_geocoder = recorded_retries(read_table(spark, data_dir, "geocoder_replies"))
    return geocoding.retry_failed_lookups(
        CoordinateCache(spark, cache_path, retry_geocoder)
    )


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and dropoffs with resolved versus placeholder coordinates, per city."""
    trips = green_trips(spark, data_dir)
    return geocoding.coverage_by_city(
        trips, read_cached_coordinates(spark, data_dir), geocoder(spark, data_dir)
    )


def unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unresolved locations with suggested spellings for correcting the cache."""
    trips = green_trips(spark, data_dir)
    return geocoding.find_unresolved_locations(
        trips, read_cached_coordinates(spark, data_dir), geocoder(spark, data_dir)
    )


def route_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's ratio of mean to straight-line distance, to validate distances and coordinates."""
    trips = green_trips(spark, data_dir)
    return geocoding.detours_by_route(
        trips, read_cached_coordinates(spark, data_dir), geocoder(spark, data_dir)
    )
