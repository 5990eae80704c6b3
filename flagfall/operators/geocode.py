"""Geocoding of location names, with at most one geocoder lookup per uncached name."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from flagfall.functions.geo import (
    FAILED_LOOKUP_SENTINEL,
    UNKNOWN_LOCATION_SENTINEL,
    is_unknown_location,
    parse_response_coordinates,
)
from flagfall.operators.lookup import Lookup
from flagfall.runtime.scratch import checkpoint

# Takes a DataFrame of distinct ``location`` names and adds each response as ``http_status`` and ``body``.
Geocoder = Callable[[DataFrame], DataFrame]

IS_NEW = "is_new"


def geocode_locations(
    locations_df: DataFrame,
    cache_df: DataFrame,
    geocoder: Geocoder,
    unknown_sentinel: float | None = UNKNOWN_LOCATION_SENTINEL,
    failed_sentinel: float | None = FAILED_LOOKUP_SENTINEL,
) -> Lookup:
    """Return a lookup of ``latitude``, ``longitude`` and :data:`IS_NEW` for a DataFrame of distinct locations.

    Entries in ``cache_df`` always take precedence, regardless of their values. On a cache miss, unknown locations
    get ``unknown_sentinel`` without a request, and failed lookups get ``failed_sentinel``. The result is
    checkpointed so that reusing it or losing an executor doesn't repeat the requests.
    """
    joined_df = locations_df.join(
        cache_df.withColumn("_known", lit(True)), "location", "left"
    )
    joined_df = checkpoint(
        joined_df.withColumn(IS_NEW, col("_known").isNull()).drop("_known")
    ).frame
    uncached_df = joined_df.filter(IS_NEW).select("location")
    is_unknown = is_unknown_location(col("location"))

    coordinates = coalesce(
        parse_response_coordinates(col("http_status"), col("body")),
        _sentinel_coordinates(failed_sentinel),
    )
    geocoded_df = geocoder(uncached_df.filter(~is_unknown)).select(
        "location", coordinates.alias("point")
    )
    unknown_df = uncached_df.filter(is_unknown).select(
        "location", _sentinel_coordinates(unknown_sentinel).alias("point")
    )
    resolved_df = geocoded_df.unionByName(unknown_df).select(
        "location", "point.*", lit(True).alias(IS_NEW)
    )
    return Lookup.of(
        joined_df.filter(~col(IS_NEW)).unionByName(resolved_df), ["location"]
    )


def add_coordinates(
    df: DataFrame, coordinates: Lookup, column: str, prefix: str
) -> DataFrame:
    """Add ``<prefix>_latitude`` and ``<prefix>_longitude`` for the location in ``column``."""
    column_mapping = {
        "location": column,
        "latitude": f"{prefix}_latitude",
        "longitude": f"{prefix}_longitude",
    }
    return coordinates.renamed(column_mapping).attach(df)


def _sentinel_coordinates(value: float | None) -> Column:
    coordinate = lit(value).cast("double")
    return struct(coordinate.alias("latitude"), coordinate.alias("longitude"))
