"""Tests for CSV record splitting and the monthly job on delivered files. The files are synthetic, some malformed."""

import random
import re
from datetime import datetime

import pytest

from flagfall.plans.green_batch import run_green_batch
from flagfall.queries.inputs import MONTH, create_cache, create_warehouse
from flagfall.sources.csv_records import read_records
from flagfall.sources.dataset import Dataset
from tests.compare import assert_same_rows, collect_rows
from tests.samples import HEADER, as_csv_line, make_green_trip


def reference_records(content):
    """Yield a file's records, splitting at each line break preceded by an even number of quotes."""
    content, start = content.removeprefix("\ufeff"), 0
    for line_break in re.finditer(r"\r?\n", content):
        if content.count('"', 0, line_break.start()) % 2 == 0:
            yield content[start : line_break.start()]
            start = line_break.end()
    yield content[start:]


@pytest.mark.parametrize("split_bytes", [2**20, 48])
def test_records_are_independent_of_input_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(0)
    fragments = ["é", "field,", '"', "\n", "\n", "\r\n", "\r"]
    contents = [
        "",
        "\ufeff",
        "header",
        "h\nx\r",
        "\ufeffh\n\r",
        "\n" * 120 + "h\nx",
        'h\n"' + "open\n" * 40,
    ]
    contents += [
        rng.choice(["", "\ufeff"]) + "".join(rng.choices(fragments, k=90))
        for _ in range(12)
    ]
    files = {f"{i:02}.csv": content for i, content in enumerate(contents)}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)

    expected = [
        (name, record_no, record)
        for name, content in files.items()
        for record_no, record in enumerate(
            filter(None, reference_records(content)), start=1
        )
        if record_no > 1
    ]
    assert_same_rows(
        collect_rows(read_records(session, str(tmp_path))),
        [(n, *record) for n, record in enumerate(expected)],
    )


def test_monthly_job_assigns_row_ids_in_input_order(spark, empty_dir, tmp_path):
    def make_line(day, **overrides):
        return as_csv_line(
            make_green_trip(
                0, lpep_pickup_datetime=datetime(2018, 11, day), **overrides
            )
        )

    multiline_location = f"Ashby\r\n\n{HEADER}"
    files = {
        "1.csv": f"\ufeff{HEADER}\r\n{make_line(1)}\r\n\r\ncut short\r\n{make_line(2, pu_location=multiline_location)}\r\n",
        "2.csv": HEADER,
        "3.csv": f"{HEADER}\n{make_line(1)}\n{make_line(3, fare_amount='$7.5')}\n{make_line(4)}",
    }
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    input_dir.mkdir()
    for name, content in files.items():
        (input_dir / name).write_bytes(content.encode())

    cache = create_cache(spark, empty_dir)
    warehouse = create_warehouse(spark)
    loaded = run_green_batch(
        spark, MONTH, str(input_dir), output, cache, warehouse, "delivery"
    )
    expected = [(0, 0, "Ashby,Mill"), (2, 1, multiline_location), (5, 2, "Ashby,Mill")]
    assert_same_rows(
        collect_rows(loaded.select("row_id", "index", "pu_location")), expected
    )
    rejected = (
        Dataset(spark, f"{output}/quarantine")
        .read()
        .select("row_id", "file_name", "reason")
    )
    assert_same_rows(
        collect_rows(rejected), [(1, "1.csv", "shape"), (4, "3.csv", "number")]
    )
