"""Geocoders backed by an HTTP service or by a table of its recorded responses."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flagfall.functions.geo import lookup_status, parse_response_coordinates
from flagfall.operators.duplicates import keep_first
from flagfall.operators.geocode import Geocoder

# HTTP statuses for transient errors and denied access. Neither indicates whether a location can be geocoded.
RETRYABLE_STATUSES = frozenset({408, 429, *range(500, 600)})
ACCESS_DENIED_STATUSES = frozenset({401, 402, 403, 407})


def recorded_geocoder(replies: DataFrame) -> Geocoder:
    """Return a geocoder that replays the earliest recorded response for each ``address``."""
    earliest_replies = keep_first(replies, ["address"], order_by="reply_id")
    responses = earliest_replies.select(
        col("address").alias("location"), "http_status", "body"
    )
    return lambda locations: locations.join(responses, "location", "left")


def recorded_retries(replies: DataFrame) -> Geocoder:
    """Return a geocoder that simulates retries by replaying the earliest successful response for each address."""
    coordinates = parse_response_coordinates(col("http_status"), col("body"))
    return recorded_geocoder(
        replies.where(
            ~lookup_status(coordinates.latitude, coordinates.longitude).isin(
                "missing", "failed"
            )
        )
    )


def http_geocoder(
    url: str,
    query_params: Mapping[str, str] | None = None,
    *,
    connections: int = 4,
    requests_per_second: float = 40.0,
    attempts: int = 4,
    backoff_seconds: float = 1.0,
    timeout_seconds: float = 20.0,
    open_url: Callable = urllib.request.urlopen,
) -> Geocoder:
    """Return a geocoder that sends ``GET url?address=<location>&<query_params>`` from the executors.

    Locations are partitioned across ``connections`` tasks, which together stay under the rate limit. Transient
    errors are retried with exponential backoff. The job fails if the service stays unavailable or unreachable,
    or rejects the API key, so that an outage isn't cached as a failed lookup for every new location.
    """
    base_params = dict(query_params or {})
    request_interval = connections / requests_per_second

    # These are closures so that Spark serializes them by value and executors don't need this package installed.
    def send_request(request_url: str) -> tuple[int, str]:
        try:
            with open_url(request_url, timeout=timeout_seconds) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            if error.code in ACCESS_DENIED_STATUSES:
                raise RuntimeError(
                    f"The geocoding service denied access with status {error.code}"
                ) from None
            if error.code in RETRYABLE_STATUSES:
                raise ConnectionError(
                    f"The geocoding service is unavailable, with status {error.code}"
                ) from None
            return error.code, ""

    def geocode_with_retries(location: str) -> tuple[int, str]:
        request_url = (
            f"{url}?{urllib.parse.urlencode({'address': location, **base_params})}"
        )
        time.sleep(request_interval)
        for attempt in range(attempts - 1):
            try:
                return send_request(request_url)
            except OSError:
                time.sleep(backoff_seconds * 2**attempt)
        return send_request(request_url)

    def geocode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            replies = [
                (location, *geocode_with_retries(location))
                for location in batch["location"]
            ]
            yield pd.DataFrame(replies, columns=["location", "http_status", "body"])

    return lambda locations: locations.repartition(connections, "location").mapInPandas(
        geocode_batches, "location string, http_status int, body string"
    )
