"""Count and remove duplicate rows. Comparisons are null-safe and strings must match exactly.

These operators use aggregations rather than window functions: partial aggregation deduplicates within each task
before the shuffle, so heavily duplicated rows don't cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    count,
    lit,
    min_by,
    struct,
    xxhash64,
)
from pyspark.sql.types import TimestampNTZType, TimestampType

from flagfall.functions.names import col, cols
from flagfall.functions.numeric import sum_or_zero
from flagfall.operators.columns import columns_of_type
from flagfall.operators.lookup import Lookup
from flagfall.operators.reshape import build_summary_table

# Up to this row count, a full shuffle is cheaper than the scans to avoid it, and it spreads a small file across cores.
ROWS_SHUFFLED_WHOLE = 1_000_000


def group_equal_rows(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group by the given columns, placing timestamp columns first.

    An aggregation that spills sorts by its first key, and a timestamp alone resolves nearly every
    comparison. With a categorical column first, a deduplication that spills takes about 50% longer.
    """
    timestamp_cols = columns_of_type(df, TimestampNTZType, TimestampType)
    return df.groupBy(
        cols(sorted(columns, key=lambda name: name not in timestamp_cols))
    )


def deduplicate_rows(df: DataFrame, order_key: str, stored: bool = False) -> DataFrame:
    """Deduplicate on all columns except ``order_key``, keeping the row with the lowest ``order_key``.

    ``stored`` marks a table as cheap to rescan. For a large stored table, row hashes are counted first, and only rows
    with a duplicate hash are shuffled and compared in full. Too many hashes to broadcast forces a full shuffle.
    """
    dedup_cols = [name for name in df.columns if name != order_key]

    def deduplicate(input_df: DataFrame) -> DataFrame:
        return (
            group_equal_rows(input_df, dedup_cols)
            .agg(F.min(col(order_key)).alias(order_key))
            .select(cols(df.columns))
        )

    if not stored or df.count() <= ROWS_SHUFFLED_WHOLE:
        return deduplicate(df)
    hashed_df = df.withColumn("_hash", xxhash64(*cols(dedup_cols)))
    duplicate_hashes = Lookup.of(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash"),
        ["_hash"],
    )
    if not duplicate_hashes.is_small:
        return deduplicate(df)
    unique_df = hashed_df.join(broadcast(duplicate_hashes.frame), "_hash", "left_anti")
    return unique_df.select(cols(df.columns)).union(
        deduplicate(duplicate_hashes.narrow(hashed_df))
    )


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key."""
    value_struct = struct(cols(name for name in df.columns if name not in keys))
    deduplicated_df = group_equal_rows(df, keys).agg(
        min_by(value_struct, col(order_by)).alias("_kept")
    )
    return deduplicated_df.select(*cols(keys), "_kept.*").select(cols(df.columns))


def keep_greatest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the greatest row for each key, comparing columns in schema order with nulls lowest.

    This makes deduplication deterministic for tables with no ordering column.
    """
    value_struct = struct(cols(name for name in df.columns if name not in keys))
    deduplicated_df = group_equal_rows(df, keys).agg(F.max(value_struct).alias("_kept"))
    return deduplicated_df.select(*cols(keys), "_kept.*").select(cols(df.columns))


def find_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return distinct incoming rows not in ``existing_df``. Unlike ``subtract``, duplicates never reach a join."""
    combined_df = incoming_df.withColumn("_held", lit(False)).unionByName(
        existing_df.withColumn("_held", lit(True))
    )
    distinct_df = group_equal_rows(combined_df, incoming_df.columns).agg(
        bool_or("_held").alias("_held")
    )
    return distinct_df.filter(~F.col("_held")).select(cols(incoming_df.columns))


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``row_count``, the ``distinct_count`` of keys, and their difference as ``surplus``."""
    key_counts = group_equal_rows(df, keys).agg(count("*").alias("_copies"))
    totals = key_counts.agg(
        sum_or_zero("_copies").alias("row_count"), count("*").alias("distinct_count")
    )
    return totals.withColumn("surplus", F.col("row_count") - F.col("distinct_count"))


def count_row_and_key_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :func:`count_duplicates` for full rows and ``by_key`` in one scan, counting keys from distinct rows."""
    row_counts = group_equal_rows(df, df.columns).agg(count("*").alias("_copies"))
    key_counts = group_equal_rows(row_counts, keys).agg(
        F.sum("_copies").alias("_copies"), count("*").alias("_variants")
    )
    total = sum_or_zero("_copies")
    cases = [(False, sum_or_zero("_variants")), (True, count("*"))]
    output_cols = ["by_key", "row_count", "distinct_count", "surplus"]
    return build_summary_table(
        key_counts,
        output_cols,
        [(by_key, total, distinct, total - distinct) for by_key, distinct in cases],
    )
