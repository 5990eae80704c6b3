"""End-to-end CLI tests that read real CSV and Parquet files and check the written outputs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flagfall.cli import main
from flagfall.plans import green_analyses, yellow_analyses
from flagfall.plans.backfill import MonthlyBackfill
from flagfall.plans.green_encoding import collapse_indicators
from flagfall.plans.trip_history import TripHistory
from flagfall.queries import (
    cleaning_sql,
    deliveries_sql,
    green_analyses_sql,
    jobs_sql,
    yellow_sql,
)
from flagfall.queries.jobs import OUTPUT_COLUMNS
from flagfall.sources.dataset import Dataset
from flagfall.sources.tables import table_path
from tests.compare import assert_matches_sql
from tests.samples import HEADER, as_csv_line


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture(autouse=True)
def own_database(spark, tmp_path):
    """Isolate each test in its own catalog database, because the jobs derive table names from the month."""
    spark.sql(f"CREATE DATABASE {tmp_path.name} LOCATION '{tmp_path}/database'")
    spark.catalog.setCurrentDatabase(tmp_path.name)
    yield
    spark.catalog.setCurrentDatabase("default")


@pytest.fixture
def cache_options(small_dir, tmp_path):
    entries = (
        pq.read_table(table_path(small_dir, "location_cache"))
        .sort_by("entry_id")
        .drop(["entry_id"])
    )
    entries.to_pandas().to_csv(tmp_path / "old_cache.csv", index=False)
    responses_path = table_path(small_dir, "geocoder_replies")
    return [
        "--cache",
        tmp_path / "cache",
        "--inherit",
        tmp_path / "old_cache.csv",
        "--replies",
        responses_path,
    ]


@pytest.fixture
def delivered_files(small_dir, tmp_path):
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    lines = (
        pq.read_table(table_path(small_dir, "green_csv_lines"))
        .sort_by("line_id")
        .to_pandas()
    )
    for name, texts in lines.groupby("file_name")["line_text"]:
        (input_dir / name).write_text(
            "".join(f"{text or ''}\n" for text in texts), encoding="utf-8"
        )
    return input_dir


def test_green_batch_from_csv_file(spark, small_dir, tmp_path, cache_options):
    trips = (
        pq.read_table(table_path(small_dir, "green_trips"))
        .sort_by("row_id")
        .to_pylist()
    )
    source = tmp_path / "trips.csv"
    output = tmp_path / "output"
    source.write_text("\n".join([HEADER, *map(as_csv_line, trips)]), encoding="utf-8")
    options = ["--month", "2018-11", "--format", "csv", "--analyses", *cache_options]
    run("green-batch", "--input", source, "--output", output, *options)

    loaded = (
        collapse_indicators(spark.table("green_trips_2018_11"))
        .select(*OUTPUT_COLUMNS)
        .drop("row_id")
    )
    assert_matches_sql(
        loaded,
        f"SELECT * EXCLUDE (row_id) FROM ({jobs_sql.GREEN_BATCH_JOB})",
        small_dir,
    )
    assert {report.name for report in (output / "analyses").iterdir()} == set(
        green_analyses.REPORTS
    )
    tips = Dataset(spark, f"{output}/analyses/city_tip_extremes").read()
    assert_matches_sql(tips, green_analyses_sql.CITY_TIP_EXTREMES, small_dir)

    spark.sql("DROP TABLE green_trips_2018_11")
    run(
        "green-report",
        "--input",
        output,
        "--output",
        tmp_path / "answers",
        "--month",
        "2018-11",
    )
    fares = Dataset(spark, f"{tmp_path}/answers/fare_by_payment_label").read()
    assert_matches_sql(fares, green_analyses_sql.FARE_BY_PAYMENT_LABEL, small_dir)
    run(
        "retry-lookups",
        "--input",
        tmp_path / "cache",
        "--output",
        tmp_path / "retried",
        *cache_options[-2:],
    )
    assert (
        Dataset(spark, f"{tmp_path}/retried")
        .read()
        .where("outcome = 'recovered'")
        .count()
        > 0
    )


def test_green_staged_from_delivered_files(
    spark, small_dir, tmp_path, cache_options, delivered_files
):
    args = [
        "green-staged",
        "--input",
        delivered_files,
        "--output",
        tmp_path,
        "--month",
        "2018-11",
        *cache_options,
    ]
    run(*args, "--stage", "clean")
    assert not (tmp_path / "geocoded").exists()
    run(*args, "--tables", "november", "november_lookup")
    assert (
        spark.table("november").count()
        == Dataset(spark, f"{tmp_path}/geocoded").read().count()
        > 0
    )
    assert spark.table("november_lookup").count() == 17
    assert_matches_sql(
        Dataset(spark, f"{tmp_path}/dashboard").read(),
        jobs_sql.GREEN_STAGED_JOB,
        small_dir,
    )


def test_ingest_backfill_and_history_jobs_from_delivered_files(
    spark, small_dir, tmp_path, delivered_files
):
    for command in ("ingest", "backfill", "merge-history"):
        run(command, "--input", delivered_files, "--output", tmp_path / command)
    schemas = Dataset(spark, f"{tmp_path}/ingest/file_schemas").read()
    assert_matches_sql(schemas, deliveries_sql.CSV_SCHEMA_REPORT, small_dir)
    months = MonthlyBackfill(spark, f"{tmp_path}/backfill").summary()
    assert_matches_sql(months, deliveries_sql.MONTHLY_BACKFILL, small_dir)
    history = TripHistory(spark, f"{tmp_path}/merge-history").summary()
    assert_matches_sql(history, deliveries_sql.LATE_TRIP_MERGE, small_dir)
    run(
        "encode-history",
        "--input",
        tmp_path / "backfill",
        "--output",
        tmp_path / "encoded",
    )
    assert (
        Dataset(spark, f"{tmp_path}/encoded/trips").read().count()
        == months.groupBy().sum("trips").first()[0]
    )


def test_yellow_batch_normalises_column_names_and_writes_analyses(
    spark, small_dir, tmp_path
):
    trips = pq.read_table(table_path(small_dir, "yellow_trips"))
    raw_trips = trips.rename_columns(
        [name.replace("_", " ").title() for name in trips.column_names]
    )
    pq.write_table(raw_trips, tmp_path / "trips.parquet")
    run(
        "yellow-batch",
        "--input",
        tmp_path / "trips.parquet",
        "--output",
        tmp_path,
        "--analyses",
    )
    for name in yellow_analyses.REPORTS:
        report = Dataset(spark, f"{tmp_path}/analyses/{name}").read()
        assert_matches_sql(
            report, getattr(yellow_sql, f"YELLOW_{name.upper()}"), small_dir
        )
    run("yellow-decode", "--input", tmp_path, "--output", tmp_path / "decoded")
    assert_matches_sql(
        Dataset(spark, f"{tmp_path}/decoded").read(),
        yellow_sql.YELLOW_CLEAN_TRIPS,
        small_dir,
    )


def test_saved_rules_reproduce_cleaning_of_training_month(spark, small_dir, tmp_path):
    trips_path = table_path(small_dir, "green_trips")
    run(
        "learn-rules",
        "--input",
        trips_path,
        "--output",
        tmp_path / "rules",
        "--month",
        "2018-11",
    )
    run(
        "apply-rules",
        "--input",
        trips_path,
        "--output",
        tmp_path / "cleaned",
        "--rules",
        tmp_path / "rules",
    )
    cleaned = Dataset(spark, f"{tmp_path}/cleaned").read()
    assert cleaned.count() == pq.read_metadata(trips_path).num_rows
    in_month = cleaned.where(
        "date(lpep_pickup_datetime) BETWEEN '2018-11-01' AND '2018-11-30'"
    )
    expected_sql = (
        f"SELECT DISTINCT * EXCLUDE (row_id) FROM ({cleaning_sql.GREEN_CLEAN_TRIPS})"
    )
    assert_matches_sql(in_month.drop("row_id").distinct(), expected_sql, small_dir)


def test_export_and_load_round_trip_is_lossless(spark, small_dir, tmp_path, capsys):
    run(
        "export",
        "--input",
        table_path(small_dir, "green_trips"),
        "--output",
        tmp_path / "export",
    )
    export_dir = capsys.readouterr().out.strip()
    run(
        "load",
        "--input",
        export_dir,
        "--format",
        "multiline-csv",
        "--output",
        tmp_path,
        "--table",
        "handed_on",
    )
    assert_matches_sql(spark.table("handed_on"), jobs_sql.GREEN_TABLE_LOAD, small_dir)


def test_explore_prints_column_report(small_dir, tmp_path, capsys):
    run(
        "explore", "--input", table_path(small_dir, "green_trips"), "--output", tmp_path
    )
    assert "congestion_surcharge" in capsys.readouterr().out


def test_evaluate_models_writes_scores(spark, small_dir, tmp_path):
    split_args = ["--month", "2018-11", "--held-back-from", "2018-11-24"]
    run(
        "evaluate-models",
        "--input",
        table_path(small_dir, "green_trips"),
        "--output",
        tmp_path,
        *split_args,
    )
    fare_scores = Dataset(spark, f"{tmp_path}/fares/scores").read().first()
    assert (
        0 < fare_scores.model_mean_absolute_error < fare_scores.line_mean_absolute_error
    )
    payment_scores = Dataset(spark, f"{tmp_path}/payment_types/scores").read().first()
    assert 0 < payment_scores.commonest_type_accuracy < payment_scores.model_accuracy


def test_predefined_query_runs_by_name(spark, small_dir, tmp_path):
    run(
        "query",
        "green_analyses.busiest_routes",
        "--input",
        small_dir,
        "--output",
        tmp_path,
    )
    assert_matches_sql(
        Dataset(spark, str(tmp_path)).read(),
        green_analyses_sql.BUSIEST_ROUTES,
        small_dir,
    )
    with pytest.raises(SystemExit):
        run(
            "query",
            "green_analyses.no_such_query",
            "--input",
            small_dir,
            "--output",
            tmp_path,
        )


def test_streaming_commands_terminate_and_write_output(
    small_dir, tmp_path, cache_options
):
    month_args = ["--month", "2018-11"]
    trips_path = table_path(small_dir, "green_trips")
    commands = {
        "stream-ingest": [table_path(small_dir, "green_csv_lines")],
        "stream-correct": [trips_path, *month_args],
        "stream-routes": [trips_path, *month_args],
        "stream-quality": [trips_path],
        "stream-geocode": [trips_path, *cache_options],
        "stream-alerts": [
            trips_path,
            "--earlier",
            trips_path,
            "--judge-from",
            "2018-11-16",
        ],
        "stream-yellow-hours": [table_path(small_dir, "yellow_trips")],
    }
    for command, args in commands.items():
        run(command, "--output", tmp_path / command, "--input", *args)
        assert (
            sum(
                pq.read_metadata(file).num_rows
                for file in Path(tmp_path / command).rglob("*.parquet")
            )
            > 0
        )
