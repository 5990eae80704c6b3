"""Test batch jobs for failure recovery, idempotent reruns and out-of-order input."""

import csv
import gzip
import io
import uuid
from datetime import datetime
from pathlib import Path

import pytest

from flagfall.functions.calendar import Month
from flagfall.plans import green_analyses
from flagfall.plans.backfill import MonthlyBackfill
from flagfall.plans.encoded_history import EncodedHistory
from flagfall.plans.green_batch import TableNames, run_green_batch
from flagfall.plans.green_encoding import collapse_indicators
from flagfall.plans.green_staged import STAGES, GreenStagedJob
from flagfall.plans.trip_history import TripHistory
from flagfall.plans.yellow_batch import YellowBatchJob, read_decoded_trips
from flagfall.queries import deliveries_sql, green_analyses_sql, jobs_sql, yellow_sql
from flagfall.queries.inputs import MONTH, read_csv_lines, create_cache
from flagfall.queries.jobs import OUTPUT_COLUMNS
from flagfall.runtime.folders import Folder
from flagfall.sources.tables import table_path
from flagfall.sources.warehouse import CatalogWarehouse
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import (
    as_csv_line,
    make_csv_lines,
    frame,
    make_green_trip,
    write_data_dir,
)
from tests.stops import stop_at


@pytest.fixture
def warehouse(spark, tmp_path):
    return CatalogWarehouse(
        spark, str(tmp_path / "tables"), prefix=f"test_{uuid.uuid4().hex}_"
    )


def fail_before_commit(output_name):
    return stop_at(
        Folder, "write_text", when=lambda folder, *_: f"/{output_name}/" in folder.path
    )


def test_green_job_resumes_after_failure_and_skips_completed_work(
    spark, awkward_dir, tmp_path, warehouse
):
    cache = create_cache(spark, awkward_dir)
    source = table_path(awkward_dir, "green_trips")
    with fail_before_commit("audit_lookup"):
        run_green_batch(spark, MONTH, source, str(tmp_path), cache, warehouse)
    with stop_at(CatalogWarehouse, "create"):
        run_green_batch(spark, MONTH, source, str(tmp_path), cache, warehouse)
    loaded_df = run_green_batch(
        spark, MONTH, "no/input/is/needed/now", str(tmp_path), cache, warehouse
    )

    assert_matches_sql(
        collapse_indicators(loaded_df).select(*OUTPUT_COLUMNS),
        jobs_sql.GREEN_BATCH_JOB,
        awkward_dir,
    )
    audit_df = warehouse.read(TableNames.of(MONTH).audit)
    assert audit_df.columns == [
        "index",
        "Column name",
        "Original value",
        "Imputed value",
    ]
    audit_df = audit_df.toDF("seq", "column_name", "original_value", "imputed_value")
    assert_matches_sql(
        audit_df.withColumn("seq", audit_df.seq.cast("int")),
        jobs_sql.GREEN_AUDIT_LOOKUP,
        awkward_dir,
    )
    (lookup_file,) = tmp_path.glob("audit_lookup/version=2/*.csv")
    first_lines = lookup_file.read_text().splitlines()[:2]
    assert first_lines == [
        "Column name,Original value,Imputed value",
        "congestion_surcharge,NaN,0.0",
    ]

    assert_matches_sql(
        green_analyses.fare_by_payment(loaded_df),
        green_analyses_sql.FARE_BY_PAYMENT_LABEL,
        awkward_dir,
    )
    assert_matches_sql(
        green_analyses.longest_trip_type(loaded_df),
        green_analyses_sql.LONGEST_TRIP_TYPE,
        awkward_dir,
    )


def test_green_job_writes_all_trips_as_compressed_csv(
    spark, tmp_path, empty_dir, warehouse
):
    trips = [
        make_green_trip(i, lpep_pickup_datetime=datetime(2018, 11, 1, i // 60, i % 60))
        for i in range(1000)
    ]
    source = table_path(write_data_dir(tmp_path, green_trips=trips), "green_trips")
    loaded_df = run_green_batch(
        spark, MONTH, source, str(tmp_path), create_cache(spark, empty_dir), warehouse
    )

    files = list(tmp_path.glob("trips/version=1/part-*"))
    assert sum(file.stat().st_size for file in files) < 50 * len(trips)
    row_ids = []
    for file in files:
        header, *records = csv.reader(
            io.StringIO(gzip.decompress(file.read_bytes()).decode())
        )
        assert ["index", *header] == loaded_df.columns
        row_ids += [int(record[header.index("row_id")]) for record in records]
    assert sorted(row_ids) == list(range(len(trips)))
    assert_same_rows(
        collect_rows(loaded_df.select("index", "row_id")), [(i, i) for i in row_ids]
    )


def test_staged_job_reruns_only_incomplete_stages(
    spark, awkward_dir, tmp_path, warehouse
):
    cache = create_cache(spark, awkward_dir)

    def make_job():
        return GreenStagedJob(
            spark,
            MONTH,
            lambda: read_csv_lines(spark, awkward_dir),
            str(tmp_path),
            cache,
            warehouse,
        )

    with pytest.raises(FileNotFoundError):
        make_job().run(only="geocode")
    with fail_before_commit("audit_lookup"):
        make_job().run()
    assert make_job().run(only="clean") == ["clean"]
    with fail_before_commit("geocoded"):
        make_job().run()
    assert make_job().run() == list(STAGES[1:])
    assert make_job().run() == []
    assert_matches_sql(
        make_job().dashboard.read(), jobs_sql.GREEN_STAGED_JOB, awkward_dir
    )
    assert_matches_sql(
        make_job().quarantine.read(), deliveries_sql.GREEN_CSV_REJECTS, awkward_dir
    )


def test_yellow_job_resumes_after_failure_and_encoding_round_trips(
    spark, awkward_dir, tmp_path
):
    def make_job():
        return YellowBatchJob(
            spark, table_path(awkward_dir, "yellow_trips"), str(tmp_path)
        )

    with fail_before_commit("code_book"):
        make_job().run()
    folders_before = make_job().encoded.folders()
    encoded_df = make_job().run()
    assert make_job().encoded.folders() == folders_before
    assert_matches_sql(encoded_df, yellow_sql.YELLOW_BATCH_JOB, awkward_dir)
    assert_matches_sql(
        make_job().missing_report.read(), yellow_sql.YELLOW_MISSING_REPORT, awkward_dir
    )
    row_count = encoded_df.count()
    expected_duplicate_report = [
        ("before", 600, row_count, 600 - row_count),
        ("after", row_count, row_count, 0),
    ]
    assert_same_rows(
        collect_rows(make_job().repeats_report.read()), expected_duplicate_report
    )

    cleaned_df = make_job().cleaned_trips()
    code_book = make_job().code_book
    assert not any(
        "column_name" in file.read_text()
        for file in Path(code_book.folders()[0]).glob("*.csv")
    )
    assert_same_rows(
        collect_rows(read_decoded_trips(spark, str(tmp_path))), collect_rows(cleaned_df)
    )


def test_backfill_skips_completed_months_and_isolates_partitions(
    spark, awkward_dir, tmp_path
):
    lines_df = read_csv_lines(spark, awkward_dir)

    def make_backfill():
        return MonthlyBackfill(spark, str(tmp_path / "months"))

    assert make_backfill().run(lines_df.filter("file_name LIKE '%2018-12%'")) == [
        "2018-12"
    ]
    with fail_before_commit("months"):
        make_backfill().run(lines_df)
    assert make_backfill().run(lines_df) == ["2018-10", "2018-11", "2019-05"]
    assert make_backfill().run(lines_df) == []

    folders_before = set(make_backfill().table.folders())
    assert make_backfill().run(lines_df, again=[Month(2018, 11)]) == ["2018-11"]
    assert {
        folder[-7:] for folder in folders_before ^ set(make_backfill().table.folders())
    } == {"2018-11"}
    assert_matches_sql(
        make_backfill().summary(), deliveries_sql.MONTHLY_BACKFILL, awkward_dir
    )


def test_multi_year_backfill_imputes_each_month_independently(spark, tmp_path):
    def make_month_lines(year, month):
        trips = [
            make_green_trip(0, lpep_pickup_datetime=datetime(year, month, day))
            for day in (1, 2, 3)
        ]
        tips = (float(month), float(month), None)
        return [
            as_csv_line(trip | {"tip_amount": tip}) for trip, tip in zip(trips, tips)
        ]

    months = [Month(year, month) for year in (2018, 2019) for month in range(1, 13)]
    lines = make_csv_lines(
        {
            f"green_{month}_1.csv": make_month_lines(month.year, month.month)
            for month in months
        }
    )
    backfill = MonthlyBackfill(spark, str(tmp_path))
    backfill.run(frame(spark, "green_csv_lines", lines))
    tips_df = backfill.summary().select("file_month", "tip_sum")
    assert_same_rows(
        collect_rows(tips_df), [(str(month), 3 * month.month) for month in months]
    )


@pytest.mark.parametrize("order", [("11", "12", "11"), ("12", "12", "11")])
def test_history_merge_is_idempotent_and_order_independent(spark, tmp_path, order):
    def make_line(month, day, total):
        return as_csv_line(
            make_green_trip(
                0, lpep_pickup_datetime=datetime(2018, month, day), total_amount=total
            )
        )

    duplicate = make_line(11, 30, 1.0)
    late = make_line(11, 30, 2.0)
    early = make_line(12, 1, 4.0)
    deliveries = {
        "11": [duplicate, duplicate, early],
        "12": [duplicate, late, early, make_line(12, 2, None)],
    }

    def merge(month):
        lines = make_csv_lines({f"green_2018-{month}_1.csv": deliveries[month]})
        TripHistory(spark, str(tmp_path / "history")).merge(
            frame(spark, "green_csv_lines", lines)
        )

    with fail_before_commit("history"):
        merge("12")
    for month in order:
        merge(month)
    summary_df = TripHistory(spark, str(tmp_path / "history")).summary()
    assert_same_rows(
        collect_rows(summary_df), [("2018-11", 2, 1, 3.0), ("2018-12", 2, 0, 4.0)]
    )

    files_before = set(tmp_path.glob("history/**/*.parquet"))
    for month in deliveries:
        merge(month)
    assert set(tmp_path.glob("history/**/*.parquet")) == files_before


def test_adding_months_preserves_existing_labels_and_partitions(spark, tmp_path):
    backfill = MonthlyBackfill(spark, str(tmp_path / "cleaned"))

    def ingest_trip(month, pu_location, do_location, vendor):
        locations = {"pu_location": pu_location, "do_location": do_location}
        trip = make_green_trip(
            0, lpep_pickup_datetime=datetime(2018, month, 2), vendor=vendor, **locations
        )
        backfill.run(
            frame(
                spark,
                "green_csv_lines",
                make_csv_lines({f"green_2018-{month}_1.csv": [as_csv_line(trip)]}),
            )
        )

    def open_history():
        return EncodedHistory(spark, str(tmp_path / "encoded"))

    ingest_trip(10, "Mill", "Dock", "Old")
    assert open_history().add_months(backfill.table) == ["2018-10"]
    october_folders = open_history().trips.folders()
    ingest_trip(11, "Abbey", "Mill", "New")
    with fail_before_commit("trips"):
        open_history().add_months(backfill.table)
    assert (
        open_history().add_months(backfill.table),
        open_history().add_months(backfill.table),
    ) == (["2018-11"], [])

    assert open_history().trips.folders(["2018-10"]) == october_folders
    assert_same_rows(
        collect_rows(open_history().code_book.read()),
        [(0, "Dock"), (1, "Mill"), (2, "Abbey")],
    )
    label_columns = ["pu_location_labels", "do_location_labels"]
    encoded_df = (
        open_history()
        .read()
        .select("file_month", "vendor_old", "vendor_new", *label_columns)
    )
    assert_same_rows(
        collect_rows(encoded_df), [("2018-10", 1, 0, 1, 0), ("2018-11", 0, 1, 2, 1)]
    )
