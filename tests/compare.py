"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flagfall.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_tables(df.toArrow(), run_sql(sql, data_dir))


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_rows(actual), _rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order. Doubles are compared with a tolerance because summation order varies."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        differences = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if not _values_match(*pair)
        ]
        assert (
            not differences
        ), f"(actual, expected) {differences} in the row {actual_row}"


def collect_rows(df: DataFrame) -> list[tuple]:
    return _rows(df.toArrow())


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> list:
    return [
        (0, 0) if v is None else (1, round(v, 7) if isinstance(v, float) else v)
        for v in row
    ]
