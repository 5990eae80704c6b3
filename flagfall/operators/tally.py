"""Frequency tables: the distinct value combinations of a few columns, with their occurrence counts.

A frequency table is sufficient to compute a mean, median, mode or linear regression. Amounts are in whole cents
and categories repeat, so it is usually tiny regardless of input size, and a chain of statistics needs one scan
instead of a dozen. A small size is not required: a frequency table remains a distributed DataFrame.
"""

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from flagfall.functions.names import cols
from flagfall.functions.numeric import sum_or_zero
from flagfall.runtime.concurrency import run_concurrently
from flagfall.runtime.scratch import checkpoint

OCCURRENCES = "occurrences"

# Frequency tables up to this size are coalesced to one partition, so that aggregating them needs no shuffle.
ROWS_FOR_ONE_TASK = 200_000


def build_frequency_table(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Count the rows per distinct combination of ``columns``, including nulls, and materialize the result."""
    return _materialize_counts(
        df.groupBy(cols(dict.fromkeys(columns))).agg(count("*").alias(OCCURRENCES))
    )


def build_frequency_tables(
    df: DataFrame, column_sets: Iterable[Collection[str]]
) -> list[DataFrame]:
    """Return a frequency table per column set, with at least those columns, in a single pass over ``df``."""
    requested = [frozenset(columns) for columns in column_sets]
    maximal_sets = [
        sorted(columns)
        for columns in dict.fromkeys(requested)
        if not any(columns < other for other in requested)
    ]
    tables = (
        _count_in_single_pass(df, maximal_sets)
        if len(maximal_sets) > 1
        else [build_frequency_table(df, columns) for columns in maximal_sets]
    )
    return [
        next(counts for counts in tables if columns.issubset(counts.columns))
        for columns in requested
    ]


def weighted_count_if(condition: Column) -> Column:
    """Sum the occurrences of the frequency table rows that match ``condition``."""
    return sum_or_zero(when(condition, col(OCCURRENCES)))


def get_frequency_table_size(counts: DataFrame) -> int | None:
    """Return the recorded row count of the frequency table that ``counts`` derives from, or None if unknown."""
    return counts.schema[OCCURRENCES].metadata.get("tally_rows")


def fits_single_partition(counts: DataFrame) -> bool:
    """Return whether ``counts`` derives from a frequency table known to fit in one partition."""
    row_count = get_frequency_table_size(counts)
    return row_count is not None and row_count <= ROWS_FOR_ONE_TASK


def _count_in_single_pass(
    df: DataFrame, column_sets: list[list[str]]
) -> list[DataFrame]:
    all_columns = sorted(set().union(*column_sets))
    grouped = df.groupingSets(
        [cols(columns) for columns in column_sets], *cols(all_columns)
    )
    all_counts = checkpoint(
        grouped.agg(F.grouping_id().alias("_set"), count("*").alias(OCCURRENCES))
    ).frame

    def extract_grouping_set(columns: list[str]) -> DataFrame:
        grouping_id = int(
            "".join("0" if name in columns else "1" for name in all_columns), base=2
        )
        return _materialize_counts(
            all_counts.filter(col("_set") == grouping_id).select(
                cols([*columns, OCCURRENCES])
            )
        )

    return run_concurrently(
        df.sparkSession,
        *(partial(extract_grouping_set, columns) for columns in column_sets),
    )


def _materialize_counts(counts: DataFrame) -> DataFrame:
    checkpointed = checkpoint(counts)
    materialized_df = checkpointed.frame.withMetadata(
        OCCURRENCES, {"tally_rows": checkpointed.rows}
    )
    return (
        materialized_df.coalesce(1)
        if fits_single_partition(materialized_df)
        else materialized_df
    )
