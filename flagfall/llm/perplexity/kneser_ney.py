"""An unpruned, interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Texts are tokenized on ASCII whitespace, with A-Z lower-cased and an end token appended. The highest order stores
raw counts. Each lower order is aggregated from the one above and stores an n-gram's continuation count (the
number of distinct words that precede it), along with the statistics needed to use it as a context.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from flagfall.llm.perplexity.hash_arrays import HashArrays, HashTableReader
from flagfall.llm.perplexity.tallies import (
    NO_PACKETS,
    PACKETS,
    Sharding,
    Tally,
    hash_ngrams,
)
from flagfall.llm.support.arrays import lengths_to_offsets, lengths_to_segment_ids
from flagfall.llm.support.text import WHITESPACE_SPLIT_TABLE, Words, compute_hashes
from flagfall.llm.support.workers import iter_chunks, ship_library, encode_utf8
from flagfall.runtime.concurrency import run_concurrently

CHUNK_BYTES = 3 * 2**20
TOKENS_PER_SHARD = 800_000
TEXT_BYTES_PER_WORD_SHARD = 16 * 2**20

UNKNOWN, START, FIRST_WORD = range(3)
# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
ADDED_COUNT = 0.1

# Indices of an n-gram's measures. The context statistics are the TOTAL count of its successors, the part due to
# REPEATED successors, and the number of successors with a count of exactly TWO or of MORE than two. Singletons,
# the vast majority, are derived as TOTAL - REPEATED.
COUNT, TOTAL, REPEATED, TWO, MORE = range(5)


@dataclass(frozen=True)
class NgramCounts:
    """A stored table with its total count and its counts-of-counts for 0, 1, 2, 3, 4 and 5+."""

    table: HashArrays
    total: int
    frequencies: tuple[int, ...]

    @property
    def distinct(self) -> int:
        return sum(self.frequencies[1:])

    @property
    def discounts(self) -> np.ndarray:
        n = self.frequencies
        if all(n[1:5]):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array(FALLBACK_DISCOUNTS)


@dataclass(frozen=True)
class KneserNeyModel:
    """Handles to the stored tables, valid until the program exits. ``orders`` starts with the unigrams."""

    vocabulary: NgramCounts
    orders: tuple[NgramCounts, ...]


def train_language_model(docs: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train a model on every text in ``docs``, including duplicates. A null or empty text is just an end token.

    The first pass assigns word IDs and the second counts n-grams of those IDs. Only aggregates reach the driver.
    """
    spark = docs.sparkSession
    texts = docs.select(encode_utf8("text").alias("text"))
    ship_library(spark)
    word_sharding = Sharding.into(
        (texts.agg(F.sum(length("text"))).first()[0] or 0) / TEXT_BYTES_PER_WORD_SHARD
    )
    words = HashArrays.planned(spark, "words", word_sharding.shards, measures=2)
    packets = texts.mapInArrow(functools.partial(_count_words, word_sharding), PACKETS)
    _run_and_release_shuffles(
        word_sharding.gather(packets, functools.partial(_assign_word_ids, words))
    )
    vocabulary = _summarize_counts(spark, words)

    shardings = [
        word_sharding,
        *[Sharding.into(vocabulary.total / TOKENS_PER_SHARD)] * (order - 1),
    ]
    packets = texts.mapInArrow(
        functools.partial(_count_ngrams, vocabulary.table, order, shardings[-1]),
        PACKETS,
    )
    tables = []
    for n in range(order, 0, -1):
        sharding = shardings[n - 1]
        lower_sharding = shardings[n - 2] if n > 1 else None
        tables.insert(
            0,
            HashArrays.planned(
                spark, f"{n}-grams", sharding.shards, measures=1 if n == order else 5
            ),
        )
        packets = sharding.gather(
            packets,
            functools.partial(
                _write_ngram_shard, tables[0], n == order, lower_sharding
            ),
        )
    _run_and_release_shuffles(packets)
    orders = run_concurrently(
        spark, *(functools.partial(_summarize_counts, spark, table) for table in tables)
    )
    return KneserNeyModel(vocabulary, tuple(orders))


def score_documents(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Score each row of ``docs`` without a shuffle. A null or empty text is scored as a single end token.

    ``n_tokens`` is the token count and ``n_known`` the in-vocabulary token count. ``score`` is the text's log10
    probability, from which ``perplexity`` is derived. ``unigram_score`` is a baseline: the log10 probability under
    a unigram model with additive smoothing of 0.1. A model trained on an empty corpus gives scores of 0.
    """
    return docs.select(
        col("doc_id").cast("long"), encode_utf8("text").alias("text")
    ).mapInArrow(
        functools.partial(_score_batches, model),
        "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double, perplexity double",
    )


def _run_and_release_shuffles(df: DataFrame) -> None:
    """Evaluate ``df`` for the files it writes, then free its shuffle data without waiting for garbage collection."""
    rdd = df.rdd
    rdd.count()
    rdd.cleanShuffleDependencies(blocking=True)


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the token count of each text."""
    words = Words.of(texts, WHITESPACE_SPLIT_TABLE)
    indices = np.insert(
        words.indices, lengths_to_offsets(words.counts)[1:], len(words.distinct)
    )
    return compute_hashes([*words.distinct, b""])[None], indices, words.counts + 1


def _pad_sequences(
    word_ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with ``order - 1`` start tokens. Return the padded IDs and the original tokens' positions."""
    positions = np.arange(len(word_ids)) + (order - 1) * (
        lengths_to_segment_ids(lengths) + 1
    )
    padded_ids = np.full(positions[-1] + 1, START, np.uint64)
    padded_ids[positions] = word_ids
    return padded_ids, positions


def _count_words(
    sharding: Sharding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_chunks(batch["text"], CHUNK_BYTES):
            hashes, indices, _ = _tokenize(texts)
            yield from sharding.deal(
                Tally(hashes, np.bincount(indices)[None])
            ).to_batches()


def _assign_word_ids(table: HashArrays, shard: int, words: Tally) -> pa.Table:
    """Write each word's count and unique ID. IDs interleave across shards, most frequent words first in each."""
    ranks = np.argsort(np.lexsort([words.grams[0], ~words.weights[COUNT]])).astype(
        np.uint64
    )
    table.write(
        shard,
        Tally(
            words.grams,
            np.stack([words.weights[COUNT], FIRST_WORD + ranks * table.shards + shard]),
        ),
    )
    return NO_PACKETS


def _count_ngrams(
    words: HashArrays, order: int, sharding: Sharding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = HashTableReader(words)
    for batch in batches:
        for _, texts in iter_chunks(batch["text"], CHUNK_BYTES):
            hashes, indices, lengths = _tokenize(texts)
            _, word_ids = vocabulary.weights(hash_ngrams(hashes))
            padded_ids, positions = _pad_sequences(word_ids[indices], lengths, order)
            grams = np.stack(
                [padded_ids[positions - lag] for lag in reversed(range(order))]
            )
            yield from sharding.deal(
                Tally(grams, np.ones((1, len(positions)), np.uint8)).summed()
            ).to_batches()


def _write_ngram_shard(
    table: HashArrays,
    is_highest_order: bool,
    below: Sharding | None,
    shard: int,
    tally: Tally,
) -> pa.Table:
    """Write a shard and emit each n-gram's contributions to its suffix and context in the next lower order.

    At the highest order, a context's successor total equals its occurrence count, so the total is carried on the
    suffix entries. Singleton n-grams then need no second entry, unless their context ends in a start token, which
    never ends a suffix.
    """
    table.write(shard, tally)
    if below is None:
        return NO_PACKETS
    is_observed = tally.weights[COUNT] > 0
    grams = tally.grams[:, is_observed]
    counts = tally.weights[COUNT, is_observed]
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    suffix_stats, context_stats = np.zeros((2, 5, len(counts)), counts.dtype)
    suffix_stats[COUNT], suffix_stats[TOTAL] = 1, counts * is_highest_order
    context_stats[TOTAL] = counts * (grams[-2] == START) if is_highest_order else counts
    context_stats[REPEATED], context_stats[TWO], context_stats[MORE] = (
        counts * (counts > 1),
        counts == 2,
        counts > 2,
    )
    has_stats = context_stats.any(0)
    lower_tally = Tally(
        np.hstack([grams[1:], grams[:-1, has_stats]]),
        np.hstack([suffix_stats, context_stats[:, has_stats]]),
    )
    return below.deal(lower_tally.summed())


def _summarize_counts(spark: SparkSession, written_table: HashArrays) -> NgramCounts:
    table = written_table.published(spark)
    names = ["total", *(f"n{count}" for count in range(6))]

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard
            for batch in batches
            for shard in batch["id"].to_pylist()
            if shard not in table.empty
        ):
            _, _, weight_ids, distinct_weights = table.mapped(shard)
            counts = distinct_weights[COUNT].astype(np.int64)[weight_ids]
            sums = [counts.sum(), *np.bincount(counts.clip(max=5), minlength=6)]
            yield pa.record_batch([[value] for value in sums], names)

    stats_df = spark.range(table.shards).mapInArrow(
        summarize_shards, ", ".join(f"{name} bigint" for name in names)
    )
    total, *frequencies = (
        value or 0 for value in stats_df.agg(*map(F.sum, names)).first()
    )
    return NgramCounts(table, total, tuple(frequencies))


def _score_batches(
    model: KneserNeyModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = HashTableReader(model.vocabulary.table)
    readers = [HashTableReader(order.table) for order in model.orders]
    smoothed_total = model.vocabulary.total + ADDED_COUNT * (
        model.vocabulary.distinct + 1
    )
    for batch in batches:
        for rows, texts in iter_chunks(batch["text"], CHUNK_BYTES):
            hashes, indices, lengths = _tokenize(texts)
            counts, word_ids = vocabulary.weights(hash_ngrams(hashes))
            sum_per_text = functools.partial(
                np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1]
            )
            score = sum_per_text(
                np.log10(
                    _compute_token_probabilities(
                        model, readers, word_ids[indices], lengths
                    )
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_tokens": lengths,
                    "n_known": sum_per_text((counts > 0)[indices], dtype=np.int64),
                    "unigram_score": sum_per_text(
                        np.log10((counts + ADDED_COUNT) / smoothed_total)[indices]
                    ),
                    "score": score,
                    "perplexity": 10 ** (-score / lengths),
                }
            )


def _compute_token_probabilities(
    model: KneserNeyModel,
    readers: list[HashTableReader],
    word_ids: np.ndarray,
    lengths: np.ndarray,
):
    """Return each token's probability, interpolated up from a uniform distribution over the vocabulary and UNKNOWN."""
    padded_ids, positions = _pad_sequences(word_ids, lengths, len(model.orders))
    probability = np.full(len(positions), 1 / (model.vocabulary.distinct + 1))
    _, n1, n2, *n3_plus = model.orders[0].frequencies
    total = model.orders[0].total
    n3_plus = sum(n3_plus)
    for n, (order, reader) in enumerate(
        zip(model.orders, readers, strict=True), start=1
    ):
        key_indices, keys = pd.factorize(
            hash_ngrams([np.roll(padded_ids, lag) for lag in reversed(range(n))])
        )
        weights = reader.weights(keys)
        count = weights[COUNT].view(np.int64)[key_indices[positions]]
        discounts = order.discounts
        backoff_mass = discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
        smoothed_count = (
            count - discounts[count.clip(max=3)] + backoff_mass * probability
        )
        np.divide(smoothed_count, total, out=probability, where=total > 0)
        if n < len(model.orders):
            total, repeated, n2, n3_plus = weights[TOTAL:].take(
                key_indices[positions - 1], axis=1
            )
            n1 = total - repeated
    return probability
