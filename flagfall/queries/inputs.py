"""Shared helpers for loading query inputs from the data directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.calendar import Month
from flagfall.operators.geocode import Geocoder
from flagfall.runtime.scratch import new_scratch_path
from flagfall.sources.coordinate_cache import CoordinateCache, deduplicate_cache_entries
from flagfall.sources.geocoders import recorded_geocoder
from flagfall.sources.tables import read_table
from flagfall.sources.warehouse import CatalogWarehouse

# Reporting month of the ``green_trips`` and ``yellow_trips`` tables.
MONTH = Month(2018, 11)


def green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "green_trips")


def yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "yellow_trips")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "green_csv_lines")


def read_cached_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the coordinate cache from ``data_dir``, deduplicated by location."""
    return deduplicate_cache_entries(read_table(spark, data_dir, "location_cache"))


def geocoder(spark: SparkSession, data_dir: str) -> Geocoder:
    """Return a geocoder that replays the responses recorded in ``data_dir``."""
    return recorded_geocoder(read_table(spark, data_dir, "geocoder_replies"))


def create_cache(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> CoordinateCache:
    """Create a coordinate cache seeded from ``data_dir``, stored in the scratch directory by default."""
    seed_entries = read_table(spark, data_dir, "location_cache")
    return CoordinateCache(
        spark,
        path or new_scratch_path(spark, "coordinates"),
        geocoder(spark, data_dir),
        seed_entries,
    )


def create_warehouse(spark: SparkSession, path: str | None = None) -> CatalogWarehouse:
    """Create a catalog warehouse with a unique table prefix, stored in the scratch directory by default."""
    return CatalogWarehouse(
        spark,
        path or new_scratch_path(spark, "tables"),
        prefix=f"scratch_{uuid.uuid4().hex[:12]}_",
    )
