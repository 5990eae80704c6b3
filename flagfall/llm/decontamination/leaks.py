"""Detect benchmark contamination in documents. Matching runs map-side, so the documents are never shuffled."""

import functools
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    sequence,
    size,
    sort_array,
    substring,
    transform,
)

from flagfall.llm.decontamination.qgram_filter import PassageIndex, MatchThresholds
from flagfall.llm.support.steps import run_materialized_steps
from flagfall.llm.support.text import decoded
from flagfall.llm.support.workers import apply_text_udf, encode_utf8
from flagfall.operators.ordering import BEFORE, with_running_total
from flagfall.runtime.scratch import checkpoint

# Size limit for a block of benchmark text that is indexed and broadcast. Each block costs one pass over the documents.
BLOCK_CHARACTERS = 2_000_000
# Long items are split into overlapping chunks so that no single item exceeds the block size.
PIECE_CHARACTERS, PIECE_OVERLAP = 100_000, 2000

MATCHES = "array<struct<item_id: bigint, edits: int>>"
_ARROW_MATCHES = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for each row of ``docs``. ``leaks`` lists each matched ``item_id`` in sorted
    order, with the minimum edit distance (``edits``) across that item's matching passages.

    ``benchmark`` has ``item_id`` and ``text``. Case, punctuation and spacing are ignored. Null and empty texts on
    either side never match, and long texts are not truncated. Duplicate items count once, duplicate documents
    produce duplicate results, and null IDs are passed through. An empty benchmark yields no matches.
    """
    leaks_df = docs.select("doc_id", "text", array().cast(MATCHES).alias("leaks"))
    leaks_df = _apply_per_block(
        leaks_df,
        benchmark,
        thresholds,
        lambda df, matches: df.withColumn("leaks", concat("leaks", matches)),
    )
    item_ids = col("leaks.item_id")
    best_matches = F.filter(
        "leaks",
        lambda leak, i: (i == 0) | ~leak.item_id.eqNullSafe(get(item_ids, i - 1)),
    )
    return leaks_df.withColumn("leaks", sort_array("leaks")).select(
        "doc_id", best_matches.alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Drop the rows of ``docs`` for which :func:`find_contamination` finds a match, preserving all columns."""
    return _apply_per_block(
        docs, benchmark, thresholds, lambda df, matches: df.filter(size(matches) == 0)
    )


def _apply_per_block(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds,
    apply_matches: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Call ``apply_matches`` with the documents and each block's matches. Only one block's index is in memory at a time."""
    chunks = _split_benchmark_into_blocks(benchmark)

    def process_block(block_id: int, df: DataFrame) -> DataFrame:
        return apply_matches(
            df,
            _build_matches_column(chunks.filter(col("block") == block_id), thresholds),
        )

    last_block_id = chunks.agg(F.max("block")).first()[0] or 0
    return process_block(
        last_block_id,
        run_materialized_steps(
            docs,
            (
                functools.partial(process_block, block_id)
                for block_id in range(last_block_id)
            ),
        ),
    )


def _split_benchmark_into_blocks(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(col("item_id").cast("long"), "text").filter(
        length("text") > 0
    )
    chunk_starts = sequence(
        lit(1), greatest(length("text") - PIECE_OVERLAP, lit(1)), lit(PIECE_CHARACTERS)
    )
    chunk_texts = transform(
        chunk_starts,
        lambda start: substring("text", start, PIECE_CHARACTERS + PIECE_OVERLAP),
    )
    chunks = items.select("item_id", explode(chunk_texts).alias("text")).distinct()
    chunks_with_offsets = with_running_total(
        chunks, ["item_id", "text"], length("text") + 100
    )
    block_id = floor(col(BEFORE) / BLOCK_CHARACTERS).alias("block")
    return checkpoint(
        chunks_with_offsets.select(
            "item_id", encode_utf8("text").alias("text"), block_id
        )
    ).frame


def _build_matches_column(block_df: DataFrame, thresholds: MatchThresholds) -> Column:
    items = block_df.toArrow()
    index = PassageIndex(decoded(items["text"].to_pylist()), thresholds)
    broadcast_index = block_df.sparkSession.sparkContext.broadcast(
        (items["item_id"].to_pylist(), index)
    )
    return apply_text_udf(
        functools.partial(_search_index, broadcast_index), MATCHES, "text"
    )


def _search_index(shared: Broadcast, texts: list[bytes]) -> pa.Array:
    item_ids, index = shared.value
    matches_per_doc = index.matches(decoded(texts))
    return pa.array(
        [
            [(item_ids[item_idx], edits) for item_idx, edits in matches.items()]
            for matches in matches_per_doc
        ],
        _ARROW_MATCHES,
    )
