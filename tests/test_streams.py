"""Check that each stream, given shuffled input across several runs, matches the reference SQL on the full input."""

import os
import random
import time
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from flagfall.plans.geocoding import TRIP_COORDINATES
from flagfall.queries import deliveries_sql, geocoding_sql, streams_sql
from flagfall.queries.inputs import MONTH, green_trips, create_cache
from flagfall.sources.dataset import Dataset
from flagfall.sources.tables import table_path
from flagfall.streaming import green, sinks, yellow
from tests.compare import assert_matches_sql
from tests.samples import as_yellow, make_green_trip
from tests.stops import stop_at

A_YEAR_AGO = time.time() - 365 * 86_400


@pytest.fixture
def feed(awkward_dir, tmp_path):
    """Run a new job instance after each of three input files. The second is replayed; the third has an old mtime."""
    input_dir = tmp_path / "inbox"
    output = tmp_path / "output"
    input_dir.mkdir()

    def run_batches(table_name, job_factory, failure=None):
        table = pq.read_table(table_path(awkward_dir, table_name))
        shuffled_indices = random.Random(0).sample(
            range(table.num_rows), table.num_rows
        )
        for batch_id in range(3):
            pq.write_table(
                table.take(shuffled_indices[batch_id::3]),
                input_dir / f"{batch_id}.parquet",
            )
            if batch_id == 2:
                os.utime(input_dir / f"{batch_id}.parquet", (A_YEAR_AGO, A_YEAR_AGO))
            if batch_id == 1 and failure:
                with failure:
                    job_factory(str(output)).run(str(input_dir))
                continue
            job = job_factory(str(output))
            job.run(str(input_dir))
            if batch_id == 1:
                # Simulate a crash after the outputs are written but before Spark commits the batch.
                for path in [
                    *output.glob("checkpoints/*/commits/1"),
                    *output.glob("checkpoints/*/commits/.1.crc"),
                ]:
                    path.unlink()
        return job

    return run_batches


def test_csv_ingest(spark, awkward_dir, feed):
    job = feed("green_csv_lines", lambda output: green.CsvIngestStream(spark, output))
    assert_matches_sql(job.result(), streams_sql.STREAM_CSV_INGEST, awkward_dir)
    assert_matches_sql(job.trips.read(), deliveries_sql.GREEN_CSV_INGEST, awkward_dir)
    assert_matches_sql(
        job.quarantine.read(), deliveries_sql.GREEN_CSV_REJECTS, awkward_dir
    )


@pytest.mark.parametrize("folders_per_level", [2, 16])
def test_corrected_trips(spark, awkward_dir, feed, monkeypatch, folders_per_level):
    monkeypatch.setattr(sinks, "FOLDERS_PER_LEVEL", folders_per_level)
    job = feed(
        "green_trips", lambda output: green.CorrectedTripsStream(spark, output, MONTH)
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_CORRECT_TRIPS, awkward_dir)


def test_route_counts(spark, awkward_dir, feed, monkeypatch):
    monkeypatch.setattr(sinks, "FOLDERS_PER_LEVEL", 2)
    job = feed(
        "green_trips", lambda output: green.RouteCountsStream(spark, output, MONTH)
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_ROUTE_COUNTS, awkward_dir)


def test_daily_quality(spark, awkward_dir, feed):
    job = feed(
        "green_trips",
        lambda output: green.DailyQualityStream(spark, output),
        failure=stop_at(Dataset, "write"),
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_DAILY_QUALITY, awkward_dir)


def test_geocoding(spark, awkward_dir, feed):
    cache = create_cache(spark, awkward_dir)
    job = feed(
        "green_trips", lambda output: green.GeocodingStream(spark, output, cache)
    )
    geocoded_df = job.result().select("row_id", *TRIP_COORDINATES)
    assert_matches_sql(geocoded_df, streams_sql.STREAM_ADD_COORDINATES, awkward_dir)
    expected_cache_sql = (
        f"SELECT * EXCLUDE (is_new) FROM ({geocoding_sql.LOCATION_CACHE_UPSERT})"
    )
    assert_matches_sql(cache.read(), expected_cache_sql, awkward_dir)


def test_fare_alerts_reuse_initial_regression_across_restarts(spark, awkward_dir, feed):
    trips_df = green_trips(spark, awkward_dir)
    first_half_df = trips_df.where(
        "date(lpep_pickup_datetime) BETWEEN '2018-11-01' AND '2018-11-15'"
    )
    train_dfs = iter([first_half_df, trips_df.limit(0), trips_df.limit(0)])
    job = feed(
        "green_trips",
        lambda output: green.FareAlertStream(
            spark, output, next(train_dfs), date(2018, 11, 16)
        ),
    )
    assert job.result().count() > 0
    assert_matches_sql(job.result(), streams_sql.STREAM_FARE_ALERTS, awkward_dir)


@pytest.mark.parametrize("stop_between_outputs", [False, True])
def test_yellow_hourly_trips(spark, awkward_dir, feed, stop_between_outputs):
    failure = stop_at(Dataset, "append", after=True) if stop_between_outputs else None
    job = feed(
        "yellow_trips", lambda output: yellow.HourlyTripsStream(spark, output), failure
    )
    assert_matches_sql(
        job.result(), streams_sql.STREAM_YELLOW_HOURLY_TRIPS, awkward_dir
    )


@pytest.mark.parametrize(
    ("new_job", "as_record", "rows_written"),
    [
        (lambda *args: green.CorrectedTripsStream(*args, MONTH), dict, 1),
        (lambda *args: green.RouteCountsStream(*args, MONTH), dict, 2),
        (yellow.HourlyTripsStream, as_yellow, 1),
    ],
    ids=["corrected", "routes", "hours"],
)
def test_batch_cost_scales_with_input_not_state_size(
    spark, tmp_path, monkeypatch, new_job, as_record, rows_written
):
    """After the first 300 trips, each batch has one duplicate and one late trip, both for already populated days."""
    trips = [
        make_green_trip(
            n, lpep_pickup_datetime=datetime(2018, 11, 1 + n % 3), pu_location=str(n)
        )
        for n in range(303)
    ]
    job = new_job(spark, str(tmp_path / "output"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for batch_id, batch in enumerate(
        [trips[:300], *([trips[i], trips[300 + i]] for i in range(3))]
    ):
        table = pa.Table.from_pylist(
            list(map(as_record, batch)), to_arrow_schema(job.input_schema)
        )
        pq.write_table(table, input_dir / f"{batch_id}.parquet")
        os.utime(input_dir / f"{batch_id}.parquet", (A_YEAR_AGO + batch_id,) * 2)

    with monkeypatch.context() as patched:
        patched.setattr(Dataset, "read", None)
        (query,) = job.start(str(input_dir), files_per_batch=1)
        query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [300, 2, 2, 2]
    for version in (2, 3, 4):
        files = tmp_path.glob(f"output/*/version={version}/*/*.parquet")
        assert sum(pq.read_metadata(file).num_rows for file in files) == rows_written
    assert job.result().count() == 303


def test_running_stream_processes_files_as_they_arrive(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    table = pq.read_table(table_path(awkward_dir, "green_trips"))
    input_dir.mkdir()
    job = green.GeocodingStream(
        spark, str(tmp_path / "output"), create_cache(spark, awkward_dir)
    )
    (query,) = job.start(str(input_dir), every="100 milliseconds", files_per_batch=1)
    try:
        assert job.result().count() == 0
        for start, length in ((0, 5), (5, 20), (25, table.num_rows)):
            pq.write_table(table.slice(start, length), input_dir / "_incoming")
            (input_dir / "_incoming").rename(input_dir / f"{start}.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    geocoded_df = job.result().select("row_id", *TRIP_COORDINATES)
    assert_matches_sql(geocoded_df, streams_sql.STREAM_ADD_COORDINATES, awkward_dir)
