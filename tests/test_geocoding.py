"""Test the coordinate cache and HTTP geocoder using a fake service, API key and responses."""

import io
import urllib.error
import urllib.parse

import pytest
from pyspark.errors import PythonException

from flagfall.operators.geocode import geocode_locations
from flagfall.plans.geocoding import retry_failed_lookups
from flagfall.runtime.folders import Folder
from flagfall.runtime.literal import create_literal_df
from flagfall.sources.coordinate_cache import CoordinateCache
from flagfall.sources.geocoders import http_geocoder, recorded_geocoder
from flagfall.sources.schemas import COORDINATES, GEOCODER_REPLIES, LOCATION_CACHE
from tests.compare import assert_same_rows, collect_rows
from tests.samples import make_geocoder_response
from tests.stops import stop_at

SPECIAL_CHARS_LOCATION = "Café & Bar,Pier #4?"


@pytest.fixture
def requests_log(tmp_path):
    log = tmp_path / "requests.log"
    log.touch()
    return log


@pytest.fixture
def new_cache(spark, tmp_path, requests_log):
    """Return a factory that reopens the cache for each run, using a fake service that logs requested addresses."""
    body = make_geocoder_response(33.5, -41.5).encode()

    def fake_urlopen(url, timeout):
        query = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
        assert query["key"] == "made-up"
        address = query["address"]
        previous_requests = requests_log.read_text(encoding="utf-8").splitlines()
        with requests_log.open("a", encoding="utf-8") as log:
            log.write(address + "\n")
        if address == "Unreachable":
            raise urllib.error.URLError("no route to host")
        if address.isdigit():
            raise urllib.error.HTTPError(url, int(address), "no", None, None)
        if address == "Refused" or (
            address == "Busy" and address not in previous_requests
        ):
            raise urllib.error.HTTPError(
                url, 400 if address == "Refused" else 429, "no", None, None
            )
        response = io.BytesIO(body)
        response.status = 200
        return response

    geocoder = http_geocoder(
        "https://geocoder.invalid/json",
        {"key": "made-up"},
        backoff_seconds=0,
        open_url=fake_urlopen,
    )
    return lambda seed_df=None: CoordinateCache(
        spark, str(tmp_path / "cache"), geocoder, seed_df
    )


def locations(spark, *names):
    return create_literal_df(spark, [(name,) for name in names], "location string")


def test_each_uncached_location_is_requested_once(spark, new_cache, requests_log):
    seed_df = create_literal_df(spark, [(1, "Failed", 0.0, 0.0)], LOCATION_CACHE)
    locations_df = locations(
        spark, SPECIAL_CHARS_LOCATION, "Refused", "Failed", "Far,UNKNOWN"
    )
    geocoded = new_cache(seed_df).update(locations_df)
    expected = [
        (SPECIAL_CHARS_LOCATION, 33.5, -41.5),
        ("Refused", 0, 0),
        ("Failed", 0, 0),
        ("Far,UNKNOWN", 360, 360),
    ]
    assert_same_rows(collect_rows(geocoded.frame.drop("is_new")), expected)

    reopened_cache = new_cache()
    folders_before = reopened_cache.dataset.folders()
    assert not any(
        row.is_new for row in reopened_cache.update(locations_df).frame.collect()
    )
    assert reopened_cache.dataset.folders() == folders_before
    assert_same_rows(collect_rows(reopened_cache.read()), expected)
    assert sorted(requests_log.read_text(encoding="utf-8").splitlines()) == [
        SPECIAL_CHARS_LOCATION,
        "Refused",
    ]


def test_rate_limited_request_is_retried(spark, new_cache, requests_log):
    assert collect_rows(new_cache().update(locations(spark, "Busy")).frame) == [
        ("Busy", 33.5, -41.5, True)
    ]
    assert requests_log.read_text().splitlines() == ["Busy", "Busy"]


@pytest.mark.parametrize(
    ("address", "message"),
    [
        ("Unreachable", "no route to host"),
        ("503", "unavailable"),
        ("403", "denied access"),
    ],
)
def test_outage_or_auth_error_fails_job_without_caching(
    spark, new_cache, address, message
):
    with pytest.raises(PythonException, match=message):
        new_cache().update(locations(spark, address))
    assert collect_rows(new_cache().read()) == []


def test_retry_requests_only_failed_locations(spark, new_cache, requests_log):
    entries = [
        ("Failed", 0, 0),
        ("Refused", 0, 0),
        ("Unknown", 0, 0),
        ("Gap", None, 0),
        ("Far", 0, 9),
    ]
    seed_df = create_literal_df(
        spark, [(1, *entry) for entry in entries], LOCATION_CACHE
    )
    retried = [
        ("Failed", 33.5, -41.5, "recovered"),
        ("Refused", 0, 0, "failed"),
        ("Unknown", 360, 360, "unknown"),
    ]
    outcomes_df = retry_failed_lookups(new_cache(seed_df))
    assert_same_rows(
        collect_rows(outcomes_df),
        [*retried, *((*entry, "kept") for entry in entries[3:])],
    )
    assert sorted(requests_log.read_text().splitlines()) == ["Failed", "Refused"]

    folders_before = new_cache().dataset.folders()
    new_cache().retry_failed()
    assert new_cache().dataset.folders() == folders_before


def test_interrupted_write_preserves_existing_entries(spark, new_cache):
    new_cache().update(locations(spark, "First"))
    with stop_at(Folder, "write_text"):
        new_cache().update(locations(spark, "Second"))
    assert collect_rows(new_cache().read()) == [("First", 33.5, -41.5)]


def test_placeholder_coordinates_can_be_null(spark):
    empty_cache_df = create_literal_df(spark, [], COORDINATES)
    empty_responses_df = create_literal_df(spark, [], GEOCODER_REPLIES)
    geocoded = geocode_locations(
        locations(spark, "Unknown", "Lost"),
        empty_cache_df,
        recorded_geocoder(empty_responses_df),
        None,
        None,
    )
    assert_same_rows(
        collect_rows(geocoded.frame),
        [("Unknown", None, None, True), ("Lost", None, None, True)],
    )
