"""Tests for dataset storage and CSV I/O. The edge-case strings and malformed files are synthetic."""

import csv
import itertools
import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from flagfall.runtime.concurrency import run_concurrently
from flagfall.runtime.folders import Folder, NewFolder
from flagfall.runtime.literal import create_literal_df
from flagfall.runtime.scratch import materialize, temporary_tables
from flagfall.sources.csv_files import CsvExport, infer_csv_schema, read_csv, read_lines
from flagfall.sources.dataset import Dataset
from flagfall.sources.formats import Csv
from tests.compare import assert_same_rows, collect_rows
from tests.stops import stop_at


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    Dataset(spark, str(tmp_path)).write(spark.range(3))
    with stop_at(Folder, "write_text"):
        Dataset(spark, str(tmp_path)).write(spark.range(10))
    assert Dataset(spark, str(tmp_path)).read().count() == 3


def test_partial_output_is_incomplete_and_gets_rewritten(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    with stop_at(Folder, "write_text"):
        dataset.write(spark.range(10))
    assert not dataset.is_complete()
    with pytest.raises(FileNotFoundError):
        dataset.read()
    assert dataset.write_if_absent(lambda: spark.range(3))
    assert not dataset.write_if_absent(
        lambda: pytest.fail("complete output must not be computed again")
    )
    assert dataset.read().count() == 3


def test_cleanup_removes_only_versions_from_same_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    Dataset(spark, str(tmp_path)).write(spark.range(1))
    reopened_dataset = Dataset(spark, str(tmp_path))
    reopened_dataset.write(spark.range(2))
    reopened_dataset.write(spark.range(3))
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "notes.txt",
        "version=1",
        "version=3",
    ]
    with pytest.raises(FileExistsError):
        NewFolder(spark, str(tmp_path))


def test_partitions_are_appended_replaced_and_read_independently(spark, tmp_path):
    schema = StructType.fromDDL("month string, n int")
    dataset = Dataset(spark, str(tmp_path), partition_by="month", schema=schema)
    assert collect_rows(dataset.read()) == []
    dataset.append(
        create_literal_df(
            spark, [("2018-10", 1), ("2018-11", 2), ("2018-12", 3)], schema
        ),
        source="first",
    )
    dataset.append(
        create_literal_df(spark, [("2018-10", 4), ("2018-11", 5)], schema),
        replacing=["2018-11", "2018-12"],
    )
    assert_same_rows(
        collect_rows(dataset.read()), [("2018-10", 1), ("2018-10", 4), ("2018-11", 5)]
    )
    assert all(
        "month=2018-11" in file for file in dataset.read(["2018-11"]).inputFiles()
    )
    assert dataset.partitions() == {"2018-10", "2018-11"}
    assert dataset.notes() == {"source": "first"}


def test_compaction_merges_fragmented_partitions_and_retains_recent_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("flagfall.sources.dataset.FOLDERS_PER_PARTITION", 3)
    dataset = Dataset(spark, str(tmp_path), partition_by="day", keep_replaced=1)
    rows = list(zip("abaa", range(4)))
    for row in rows:
        dataset.append(create_literal_df(spark, [row], "day string, n int"))
        dataset.compact()
    assert_same_rows(collect_rows(dataset.read()), rows)
    assert dataset.folders() == [
        f"{tmp_path}/version=2/day=b",
        f"{tmp_path}/version=5/day=a",
    ]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "version=2",
        "version=4",
        "version=5",
    ]


def test_csv_round_trips_special_characters_with_spark_and_stdlib_readers(
    spark, tmp_path
):
    characters = 'a",\\ \n\r\0#\t\ufeff\ufdd0'
    texts = [
        "".join(parts)
        for length in range(4)
        for parts in itertools.product(characters, repeat=length)
    ]
    rows = [
        (text, i, text) for i, text in enumerate([*texts, None, "NA", "NaN", "None"])
    ]
    dataset = Dataset(spark, str(tmp_path), Csv(rows_per_file=100))
    dataset.write(
        create_literal_df(spark, rows, "`first, text` string, i int, last string")
    )
    assert_same_rows(collect_rows(Dataset(spark, str(tmp_path)).read()), rows)

    stdlib_rows = []
    for file in Path(dataset.folders()[0]).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as lines:
            stdlib_rows += [
                (row["first, text"], int(row["i"]), row["last"])
                for row in csv.DictReader(lines)
            ]
    assert_same_rows(stdlib_rows, [(text or "", i, text or "") for text, i, _ in rows])


def test_gzipped_csv_round_trips_special_characters_and_limits_rows_per_file(
    spark, tmp_path
):
    characters = 'a",\\ \n\r\0#\t\ufeff\ufdd0'
    texts = [
        "".join(parts)
        for length in range(4)
        for parts in itertools.product(characters, repeat=length)
    ]
    rows = [(text, i, text) for i, text in enumerate([*texts, None])]
    dataset = Dataset(spark, str(tmp_path), Csv(rows_per_file=100, gzip=True))
    dataset.write(create_literal_df(spark, rows, "first string, i int, last string"))
    assert_same_rows(collect_rows(Dataset(spark, str(tmp_path)).read()), rows)
    assert len(list(tmp_path.glob("version=1/part-*.csv.gz"))) >= len(rows) / 100


def test_uncompressed_csv_is_readable_when_manifest_omits_gzip_option(spark, tmp_path):
    Dataset(spark, str(tmp_path), Csv()).write(spark.range(3))
    version_folder = Folder(spark, str(tmp_path / "version=1"))
    manifest = json.loads(version_folder.read_text("_manifest.json"))
    del manifest["format"]["options"]["gzip"]
    Folder(spark, str(tmp_path / "version=2")).write_text(
        "_manifest.json", json.dumps(manifest)
    )
    assert_same_rows(
        collect_rows(Dataset(spark, str(tmp_path), Csv(gzip=True)).read()),
        [(0,), (1,), (2,)],
    )


def test_export_preserves_numeric_and_timestamp_precision(spark, tmp_path):
    rows = [
        (0.1 + 0.2, datetime(2018, 11, 4, 0, 30, 0, 1)),
        (-1e-300, datetime(1, 1, 1)),
        (1.7e308, None),
    ]
    export = CsvExport(spark, str(tmp_path))
    export.write(spark.range(5))
    folder = export.write(
        create_literal_df(spark, rows, "n double, moment timestamp_ntz")
    )
    assert sorted(collect_rows(export.read())) == sorted(rows)
    assert [str(entry) for entry in tmp_path.iterdir()] == [folder]


def test_spark_csv_reader_returns_only_latest_export(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("someone else's file")
    CsvExport(spark, str(tmp_path)).write(spark.range(5))
    with stop_at(Folder, "write_text"):
        CsvExport(spark, str(tmp_path)).write(spark.range(4))
    for row_count in (2, 3):
        CsvExport(spark, str(tmp_path)).write(spark.range(row_count))
    assert sorted(
        row.id for row in spark.read.csv(str(tmp_path), header=True).collect()
    ) == ["0", "1", "2"]
    assert (
        len(list(tmp_path.glob(".*version=*"))) == 3
        and (tmp_path / "_notes.txt").exists()
    )


def test_failed_temp_file_rename_does_not_block_later_writes(spark, tmp_path):
    failing_folder = Folder(spark, str(tmp_path))
    failing_folder._file_system = SimpleNamespace(
        create=failing_folder._file_system.create, rename=lambda *_: False
    )
    with pytest.raises(OSError):
        failing_folder.write_text("rules.json", "first")
    Folder(spark, str(tmp_path)).write_text("rules.json", "second")
    assert (tmp_path / "rules.json").read_text() == "second"


def test_temporary_tables_are_deleted_on_context_exit(spark):
    outer_df = materialize(spark.range(3))
    with temporary_tables(spark):
        temp_dfs = run_concurrently(
            spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
        )
        files = [
            Path(urlsplit(file).path)
            for temp_df in temp_dfs
            for file in temp_df.inputFiles()
        ]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
    assert outer_df.count() == materialize(outer_df).count() == 3


def test_read_csv_matches_columns_by_normalized_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Fare Amount,Unused,PU Location\r\n7.5,x," A,""B"""\r\nNA,x,NaN\r\n,x,""\r\n'
    )
    df = read_csv(
        spark,
        str(tmp_path),
        StructType.fromDDL("pu_location string, fare_amount double"),
        "row_id",
    )
    assert_same_rows(
        collect_rows(df), [(1, ' A,"B"', 7.5), (2, None, None), (3, None, None)]
    )
    with pytest.raises(ValueError, match="lacks tip_amount"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("tip_amount double"))
    with pytest.raises(PySparkException, match="Not a double: x"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("unused double")).collect()


@pytest.mark.parametrize("multi_line", [False, True])
def test_read_csv_preserves_special_characters(spark, tmp_path, multi_line):
    characters = 'a",\\ #\t\ufdd0' + "\n" * multi_line
    texts = [
        "".join(parts)
        for length in range(1, 5)
        for parts in itertools.product(characters, repeat=length)
    ]
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("A", "B"), *zip(texts, texts)])
    df = read_csv(
        spark,
        str(tmp_path),
        StructType.fromDDL("a string, b string"),
        multi_line=multi_line,
    )
    assert collect_rows(df) == list(zip(texts, texts))


def test_read_csv_rejects_files_with_inconsistent_column_order(spark, tmp_path):
    schema = StructType.fromDDL("fare double, tip double")
    (tmp_path / "a.csv").write_text("Fare,Tip\n9,1\n")
    (tmp_path / "b.csv").write_text("FARE,tip\n8,2\n")
    assert_same_rows(
        collect_rows(read_csv(spark, str(tmp_path), schema)), [(9, 1), (8, 2)]
    )
    (tmp_path / "c.csv").write_text("Tip,Fare\n3,7\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), schema).collect()


def test_infers_csv_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Whole No.,With Gap,Fraction,Price,Empty\n1,2,3,4,\n-5,NA,0.5,$7,\n"
    )
    schema = infer_csv_schema(spark, str(tmp_path))
    assert (
        schema.simpleString()
        == "struct<whole_no.:bigint,with_gap:double,fraction:double,price:string,empty:double>"
    )
    assert collect_rows(read_csv(spark, str(tmp_path), schema)) == [
        (1, 2, 3, "4", None),
        (-5, None, 0.5, "$7", None),
    ]


def test_row_and_line_numbers_follow_file_order_across_input_splits(
    spark, tmp_path, either_scale
):
    files = {"a.csv": range(40), "b.csv": range(40, 900), "c.csv": range(0)}
    for name, values in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in ["N", *values]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")

    df = read_csv(session, str(tmp_path), StructType.fromDDL("n bigint"), "row_id")
    assert_same_rows(collect_rows(df), [(n + 1, n) for n in range(900)])
    lines = [
        (name, num, str(text))
        for name, values in files.items()
        for num, text in enumerate(["N", *values], 1)
    ]
    assert_same_rows(
        collect_rows(read_lines(session, str(tmp_path))),
        [(i, *line) for i, line in enumerate(lines, 1)],
    )
