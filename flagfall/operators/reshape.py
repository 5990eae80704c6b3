"""Reshaping helpers that unpivot columns into rows, so that many columns can be aggregated in one scan."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    inline,
    lit,
    posexplode_outer,
    struct,
)

from flagfall.functions.names import cols


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of the same type into ``column_name`` and ``value`` rows, including nulls."""
    return df.unpivot(cols(keep), cols(columns), "column_name", "value")


def count_column_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each distinct row of :func:`unpivot_columns`, grouping by column index and resolving names afterwards."""
    exploded_df = df.select(
        *cols(by), posexplode_outer(array(*cols(columns))).alias("_place", "value")
    )
    column_name = get(lit(list(columns)), col("_place")).alias("column_name")
    return (
        exploded_df.groupBy("value", "_place", *cols(by))
        .count()
        .select(*cols(by), column_name, "value", "count")
    )


def build_summary_table(
    df: DataFrame, names: Sequence[str], rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Build a small table of literals and global aggregates over ``df`` in a single pass."""
    structs = [
        struct(
            *(lit(value).alias(name) for name, value in zip(names, row, strict=True))
        )
        for row in rows
    ]
    return df.agg(array(*structs).alias("_rows")).select(inline("_rows"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def split_generated_code(df: DataFrame) -> DataFrame:
    """Make whole-stage codegen put downstream operators in a separate Java method, leaving the rows unchanged.

    Spark fuses a chain of projections and broadcast joins into one method. The JVM doesn't JIT-compile methods
    larger than 8,000 bytes, so such a stage runs several times slower. A generator starts a new method, and
    exploding a single-element array yields every row exactly once.
    """
    return df.select("*", explode(array(lit(0))).alias("_once")).drop("_once")
