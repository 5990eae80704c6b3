"""Column expressions for location names, coordinates and geocoder responses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    concat,
    cos,
    from_json,
    get_json_object,
    lit,
    lower,
    radians,
    regexp_replace,
    sin,
    sqrt,
    struct,
    substring_index,
    when,
)

EARTH_RADIUS_MILES = 3958.8

# Sentinel values, used for both latitude and longitude.
UNKNOWN_LOCATION_SENTINEL = 360.0
FAILED_LOOKUP_SENTINEL = 0.0

# Inclusive range of successful HTTP status codes, and the JSON path of the best match in the response body.
SUCCESS_STATUS_CODES = (200, 298)
BEST_MATCH_PATH = "results[0].geometry.location"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_city(location: Column) -> Column:
    """Return the part of ``City,Zone`` before the first comma, or the whole string if it has no comma."""
    return substring_index(location, ",", 1)


def normalize_location(location: Column) -> Column:
    """Lowercase the name and remove whitespace, since most zone name variants differ only in case or spacing."""
    return regexp_replace(lower(location), r"[\s\p{Z}]+", "")


def is_unknown_location(location: Column) -> Column:
    """Check whether the name contains ``unknown``, ignoring case."""
    return lower(location).contains("unknown")


def lookup_status(latitude: Column, longitude: Column) -> Column:
    """Return ``missing`` for null coordinates, ``unknown`` or ``failed`` for sentinels, otherwise ``located``."""
    return (
        when(latitude.isNull() | longitude.isNull(), "missing")
        .when(
            (latitude == UNKNOWN_LOCATION_SENTINEL)
            & (longitude == UNKNOWN_LOCATION_SENTINEL),
            "unknown",
        )
        .when(
            (latitude == FAILED_LOOKUP_SENTINEL)
            & (longitude == FAILED_LOOKUP_SENTINEL),
            "failed",
        )
        .otherwise("located")
    )


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether the coordinates are non-null, in range and not a sentinel pair."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & (lookup_status(latitude, longitude) == "located")


def haversine_miles(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the great-circle distance in miles between two points given in degrees."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lng_term = sin(radians(lng_b - lng_a) / 2) ** 2
    half_chord = sqrt(lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lng_term)
    return (
        2 * EARTH_RADIUS_MILES * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def parse_response_coordinates(status: Column, body: Column) -> Column:
    """Extract the (latitude, longitude) of the best match from a geocoder response.

    Returns null unless the status is successful, the whole body is valid JSON and both coordinates are JSON numbers.
    Duplicate keys are accepted, as JSON allows them.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit('{"body":' + prefix), body, lit(suffix + ',"parsed":true}')
        )
        return from_json(wrapped, "parsed boolean", STRICT_JSON_OPTIONS)["parsed"]

    # Spark stops parsing after the first JSON value and ignores trailing text. Only a body that is
    # exactly one value parses both as an array element and as an object member.
    is_json = parses_when_wrapped("[", "]") & parses_when_wrapped("", "")
    point = from_json(
        get_json_object(body, f"$.{BEST_MATCH_PATH}"),
        "lat double, lng double",
        STRICT_JSON_OPTIONS,
    )
    is_valid = (
        status.between(*SUCCESS_STATUS_CODES)
        & is_json
        & point["lat"].isNotNull()
        & point["lng"].isNotNull()
    )
    return when(
        is_valid,
        struct(point["lat"].alias("latitude"), point["lng"].alias("longitude")),
    )
