"""Row numbers, ranks and running totals that avoid moving a large table or group into a single partition."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    bit_count,
    bit_or,
    bitwise_not,
    bool_and,
    call_function,
    coalesce,
    count_if,
    get,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    when,
)

from flagfall.functions.names import col, cols
from flagfall.operators import lookup
from flagfall.operators.lookup import Lookup
from flagfall.runtime.scratch import checkpoint

BEFORE, TOTAL = "_before", "_total"

# Target size of a range partition. Once every core has one, partitions grow up to the maximum.
ROWS_PER_RANGE = 200_000
MAX_ROWS_PER_RANGE = 10_000_000

INDEX_BLOCK_BITS = 15
# A bitmap has one bit per key in a span, packed into 64-bit words. Its size in bytes is an estimate including counts.
SPAN_BITS, WORD_BITS, BYTES_PER_SPAN = 11, 6, 480


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: Column,
    by: Sequence[str] = (),
    max_rows: int | None = None,
) -> DataFrame:
    """Add the sum of ``weight`` over the group's preceding rows (:data:`BEFORE`) and all its rows (:data:`TOTAL`).

    Rows are split into range partitions of bounded size. Each partition is summed by one task, and only the
    partition totals are combined across a group. ``order_by`` must not have ties within a group. Passing a
    small ``max_rows`` skips the checkpoint used to count the rows.
    """
    weighted_df = df.withColumn("_weight", weight.cast("long"))
    if max_rows is None or max_rows > ROWS_PER_RANGE:
        checkpointed = checkpoint(weighted_df)
        weighted_df = checkpointed.frame
        max_rows = checkpointed.rows
    range_window = Window.partitionBy("_range", *cols(by)).orderBy(*order_by)
    if max_rows <= ROWS_PER_RANGE:
        weighted_df = weighted_df.coalesce(1).withColumn("_range", spark_partition_id())
        return weighted_df.select(
            *cols(df.columns), *_preceding_and_total_weight("_weight", range_window)
        )

    # Range boundaries are sampled, so checkpoint to ensure both passes see the same partitioning.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(
        max(min(max_rows / ROWS_PER_RANGE, parallelism), max_rows / MAX_ROWS_PER_RANGE)
    )
    partitioned_df = weighted_df.repartitionByRange(
        num_partitions, *cols(by), *order_by
    )
    weighted_df = checkpoint(
        partitioned_df.withColumn("_range", spark_partition_id())
    ).frame
    join_key = struct("_range", *cols(by)).alias("_piece")
    subtotals_df = weighted_df.groupBy("_range", *cols(by)).agg(
        F.sum("_weight").alias("_weight")
    )
    offsets_df = subtotals_df.select(
        join_key,
        *_preceding_and_total_weight(
            "_weight", Window.partitionBy(*cols(by)).orderBy("_range")
        ),
    )
    local_prefix_sum, _ = _preceding_and_total_weight("_weight", range_window)
    return (
        weighted_df.select(
            *cols(df.columns), join_key, local_prefix_sum.alias("_within")
        )
        .join(offsets_df, "_piece")
        .select(
            *cols(df.columns), (F.col(BEFORE) + F.col("_within")).alias(BEFORE), TOTAL
        )
    )


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Prepend a column of consecutive row numbers within each group, ordered by ``order_by``."""
    cumulative_df = with_running_total(df, order_by, lit(1), by)
    return cumulative_df.select(
        (F.col(BEFORE) + start).cast("int").alias(name), *cols(df.columns)
    )


def with_rank(df: DataFrame, name: str, count: str) -> DataFrame:
    """Rank rows by descending ``count``, giving ties the same rank. Only the distinct counts are sorted."""
    checkpointed_df = checkpoint(df).frame
    tie_counts_df = checkpointed_df.groupBy(col(count)).agg(F.count("*").alias("_ties"))
    cumulative_df = with_running_total(
        tie_counts_df, [col(count).desc()], F.col("_ties")
    )
    return Lookup.of(
        cumulative_df.select(col(count), (F.col(BEFORE) + 1).cast("int").alias(name)),
        [count],
    ).attach(checkpointed_df)


def with_row_index(
    df: DataFrame, order_key: str, name: str = "index", keys: DataFrame | None = None
) -> DataFrame:
    """Prepend a consecutive zero-based row index, ordered by a unique integer key.

    If the key bitmaps are small enough to broadcast, each row's index is the count of smaller keys in them, and
    ``df`` is not shuffled. Otherwise the wide rows are shuffled once, by block. A block contains the keys with the
    same high bits, so its key range bounds its row count. Bitmaps and block sizes are computed from the key column
    alone, or from ``keys``, an optional DataFrame with the same keys that is cheaper to scan.
    """
    keys = df if keys is None else keys
    key = col(order_key).cast("long")
    if (bitmaps := _build_key_bitmaps(keys, key)) is not None:
        span, word_index, bit_index = _bitmap_position(key)
        lower_bits = get("_words", word_index).bitwiseAND(
            bitwise_not(_shift_left(-1, bit_index))
        )
        row_index = F.col(BEFORE) + get("_earlier", word_index) + bit_count(lower_bits)
        return bitmaps.attach(df.select("*", span)).select(
            row_index.alias(name), *cols(df.columns)
        )

    block_id = shiftright(key, INDEX_BLOCK_BITS).alias("_block")
    offsets_df = with_running_total(
        keys.groupBy(block_id).count(), ["_block"], F.col("count")
    )
    local_index = (
        row_number().over(Window.partitionBy("_block").orderBy(col(order_key))) - 1
    )
    return (
        df.select("*", block_id)
        .withColumn("_within", local_index)
        .join(offsets_df.select("_block", BEFORE), "_block", "left")
        .select((F.col(BEFORE) + F.col("_within")).alias(name), *cols(df.columns))
    )


def row_index_of(df: DataFrame, order_key: str, keys: Sequence[int]) -> Column:
    """Compute :func:`with_row_index` for a few keys by counting the smaller keys, without shuffling the rows."""
    key = col(order_key)
    indexes = (
        df.agg(*(count_if(key < target_key) for target_key in keys)).first()
        if keys
        else ()
    )
    return coalesce(
        *(when(key == k, index) for k, index in zip(keys, indexes)),
        lit(None).cast("long"),
    )


def top_rows(
    df: DataFrame,
    count: int,
    order_by: Sequence[Column | str],
    position_column: str = "position",
) -> DataFrame:
    """Return the top ``count`` rows by ``order_by``, numbered from 1. Each partition emits only its local top rows."""
    cumulative_df = with_running_total(
        df.orderBy(*order_by).limit(count), order_by, lit(1), max_rows=count
    )
    return cumulative_df.select(
        (F.col(BEFORE) + 1).cast("int").alias(position_column), *cols(df.columns)
    )


def _build_key_bitmaps(keys: DataFrame, key: Column) -> Lookup | None:
    """Build a bitmap (``_words``) per non-empty span, with prefix counts per word (``_earlier``) and per span.

    Return None if the bitmaps are too large to broadcast, or if null or duplicate keys prevent using one bit per row.
    """
    span, word_index, bit_index = _bitmap_position(key)
    if (
        keys.agg(approx_count_distinct(span)).first()[0] * BYTES_PER_SPAN
        > lookup.BROADCAST_BYTES
    ):
        return None
    row_count = F.count("*").alias("_rows")
    words_df = keys.groupBy(span, word_index.alias("_word")).agg(
        row_count, bit_or(_shift_left(1, bit_index)).alias("_bits")
    )
    words = [
        F.max(when(F.col("_word") == i, F.col("_bits")))
        for i in range(2 ** (SPAN_BITS - WORD_BITS))
    ]
    bitmap = array(*(coalesce(bits, lit(0)) for bits in words)).alias("_words")
    is_exact = bool_and(bit_count("_bits").eqNullSafe(F.col("_rows"))).alias(
        "_is_exact"
    )
    spans = checkpoint(
        words_df.groupBy("_span").agg(F.sum("_rows").alias("_rows"), bitmap, is_exact)
    )
    if (
        spans.rows * BYTES_PER_SPAN > lookup.BROADCAST_BYTES
        or not spans.frame.filter(~F.col("_is_exact")).isEmpty()
    ):
        return None

    def count_preceding_keys(_: Column, index: Column) -> Column:
        return aggregate(
            F.slice("_words", 1, index), lit(0), lambda acc, bits: acc + bit_count(bits)
        )

    cumulative_df = with_running_total(
        spans.frame, ["_span"], F.col("_rows"), max_rows=spans.rows
    )
    bitmaps_df = cumulative_df.select(
        "_span",
        "_words",
        transform("_words", count_preceding_keys).alias("_earlier"),
        BEFORE,
    )
    return Lookup(bitmaps_df, ("_span",), is_small=True)


def _bitmap_position(key: Column) -> tuple[Column, Column, Column]:
    """Return a key's ``_span``, its word index within the span, and its bit index within the word."""
    word_index = shiftright(key.bitwiseAND(2**SPAN_BITS - 1), WORD_BITS)
    return (
        shiftright(key, SPAN_BITS).alias("_span"),
        word_index.cast("int"),
        key.bitwiseAND(2**WORD_BITS - 1).cast("int"),
    )


def _shift_left(value: int, num_bits: Column) -> Column:
    return call_function("shiftleft", lit(value).cast("long"), num_bits)


def _preceding_and_total_weight(
    weight: str, window: WindowSpec
) -> tuple[Column, Column]:
    running_total = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (running_total - F.col(weight)).alias(BEFORE), total.alias(TOTAL)
