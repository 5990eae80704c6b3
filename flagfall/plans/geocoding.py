"""Pickup and dropoff geocoding, and geocoding quality reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    min_by,
    struct,
    try_divide,
    when,
)

from flagfall.functions.geo import (
    extract_city,
    haversine_miles,
    is_valid_coordinate,
    is_unknown_location,
    lookup_status,
    normalize_location,
)
from flagfall.functions.names import cols
from flagfall.operators.encode import distinct_values
from flagfall.operators.geocode import (
    IS_NEW,
    Geocoder,
    add_coordinates,
    geocode_locations,
)
from flagfall.operators.lookup import Lookup
from flagfall.operators.reshape import unpivot_columns
from flagfall.runtime.scratch import checkpoint
from flagfall.sources.coordinate_cache import CoordinateCache
from flagfall.sources.schemas import ROUTE_KEY

TRIP_COORDINATES = ("pu_latitude", "pu_longitude", "do_latitude", "do_longitude")


def get_distinct_locations(trips: DataFrame) -> DataFrame:
    """Return the distinct pickup and dropoff locations in a single ``location`` column."""
    return distinct_values(trips, ROUTE_KEY, "location")


def add_trip_coordinates(trips: DataFrame, coordinates: Lookup) -> DataFrame:
    """Add the :data:`TRIP_COORDINATES` columns without dropping or duplicating trips."""
    return add_coordinates(
        add_coordinates(trips, coordinates, "pu_location", "pu"),
        coordinates,
        "do_location",
        "do",
    )


def refresh_cache(cache: CoordinateCache, trips: DataFrame) -> DataFrame:
    """Add new trip locations to the cache and return all cache entries with an ``is_new`` flag."""
    coordinates = cache.update(get_distinct_locations(trips))
    return (
        coordinates.renamed({"location": "location", IS_NEW: IS_NEW})
        .attach(cache.read())
        .fillna({IS_NEW: False})
    )


def retry_failed_lookups(cache: CoordinateCache) -> DataFrame:
    """Retry failed geocoding lookups and return all cache entries with their ``outcome``.

    The outcome is ``kept`` for entries that were not retried, otherwise ``unknown``, ``recovered`` or ``failed``.
    """
    retried = cache.retry_failed().renamed({"location": "location", IS_NEW: "outcome"})
    outcome = (
        when(col("outcome").isNull(), "kept")
        .when(is_unknown_location(col("location")), "unknown")
        .when(lookup_status(col("latitude"), col("longitude")) == "failed", "failed")
        .otherwise("recovered")
    )
    return retried.attach(cache.read()).withColumn("outcome", outcome)


def coverage_by_city(
    trips: DataFrame, cached_locations: DataFrame, geocoder: Geocoder
) -> DataFrame:
    """Count ``locations``, ``pickups`` and ``dropoffs`` by city and lookup ``outcome``."""
    return (
        _get_location_usage_and_outcomes(trips, cached_locations, geocoder)
        .groupBy(extract_city(col("location")).alias("city"), "outcome")
        .agg(
            count("*").alias("locations"),
            F.sum("pickups").alias("pickups"),
            F.sum("dropoffs").alias("dropoffs"),
        )
    )


def find_unresolved_locations(
    trips: DataFrame, cached_locations: DataFrame, geocoder: Geocoder
) -> DataFrame:
    """Return locations with failed or incomplete lookups, which the cache does not retry automatically.

    ``trip_ends`` counts the affected pickups and dropoffs. ``suggestion`` is the most frequent geocoded
    location name that differs only in case or whitespace.
    """
    trip_ends = (col("pickups") + col("dropoffs")).alias("trip_ends")
    normalized_name = normalize_location(col("location")).alias("spelling")
    locations = _get_location_usage_and_outcomes(
        trips, cached_locations, geocoder
    ).select("location", "outcome", trip_ends, normalized_name)
    most_frequent = min_by("location", struct(-col("trip_ends"), "location")).alias(
        "suggestion"
    )
    suggestions = (
        locations.filter(col("outcome") == "located")
        .groupBy("spelling")
        .agg(most_frequent)
    )
    unresolved = locations.filter(col("outcome").isin("failed", "missing"))
    return Lookup.of(suggestions, ["spelling"]).attach(unresolved).drop("spelling")


def detours_by_route(
    trips: DataFrame, cached_locations: DataFrame, geocoder: Geocoder
) -> DataFrame:
    """Compare mean metered distance with haversine distance for each route between two geocoded locations.

    Trips are aggregated by route first, so the coordinate join runs on routes rather than individual trips.
    """
    eligible_trips = trips.filter(
        (col("trip_distance") > 0) & (col("pu_location") != col("do_location"))
    )
    routes = eligible_trips.groupBy(*ROUTE_KEY).agg(
        count("*").alias("trips"), avg("trip_distance").alias("mean_distance")
    )
    routes = checkpoint(routes).frame
    coordinate_cols = cols(TRIP_COORDINATES)
    return (
        add_trip_coordinates(
            routes,
            geocode_locations(
                get_distinct_locations(routes), cached_locations, geocoder
            ),
        )
        .filter(
            is_valid_coordinate(*coordinate_cols[:2])
            & is_valid_coordinate(*coordinate_cols[2:])
        )
        .select(
            *routes.columns, haversine_miles(*coordinate_cols).alias("straight_miles")
        )
        .withColumn("detour", try_divide("mean_distance", "straight_miles"))
    )


def _get_location_usage_and_outcomes(
    trips: DataFrame, cached_locations: DataFrame, geocoder: Geocoder
) -> DataFrame:
    """Return ``pickups``, ``dropoffs`` and the lookup ``outcome`` per ``location``, scanning the trips once."""
    is_pickup = col("column_name") == "pu_location"
    by_location = (
        unpivot_columns(trips, ROUTE_KEY)
        .dropna()
        .groupBy(col("value").alias("location"))
    )
    counts = checkpoint(
        by_location.agg(
            count_if(is_pickup).alias("pickups"), count_if(~is_pickup).alias("dropoffs")
        )
    ).frame
    geocoded = geocode_locations(
        counts.select("location"), cached_locations, geocoder
    ).attach(counts)
    return geocoded.withColumn(
        "outcome", lookup_status(col("latitude"), col("longitude"))
    )
