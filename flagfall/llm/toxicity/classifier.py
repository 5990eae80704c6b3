"""Train the toxicity network from document-level labels and score documents with it.

Labels don't identify which part of a document is toxic, so Spark first computes each term's document frequency in
the toxic and clean training documents. These counts select the top candidate windows of each sampled document. The
network is fitted on each document's top candidate, and the document-level pooling on all of its candidates.
"""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    col,
    count,
    count_if,
    length,
    transform,
    xxhash64,
)

from flagfall.llm.perplexity.hash_arrays import HashArrays
from flagfall.llm.perplexity.tallies import Tally, hash_ngrams
from flagfall.llm.support.arrays import changes, lengths_to_segment_ids, batch_slices
from flagfall.llm.support.learning import Weights, optimize_adamw
from flagfall.llm.support.rows import bounded_sample, join_labels
from flagfall.llm.support.text import PUNCTUATION_SPLIT_TABLE, Words, get_lengths
from flagfall.llm.support.workers import (
    iter_chunks,
    apply_text_udf,
    ship_library,
    encode_utf8,
)
from flagfall.llm.toxicity import network, pooling
from flagfall.llm.toxicity.inputs import (
    Buckets,
    InMemoryCounts,
    MemoryMappedCounts,
    TermCounts,
    Windows,
    hash_terms,
)
from flagfall.runtime.scratch import checkpoint

THRESHOLD = 0.5
WINDOWS_AT_ONCE, TRAINING_WINDOWS = 1000, 128
MIN_STEPS = 80
# Number of top-scoring words summed to rank a candidate window; a sum over all words would mostly be noise.
TELLING_WORDS = 3
CHUNK_BYTES = 4 * 2**20
# Byte limit on top of the word limit. Windows that exceed it, due to abnormally long words, are excluded from training.
MAX_WINDOW_BYTES = 2000
# Maximum number of terms (16 bytes each) to broadcast. Larger tables are stored in shards of about this size.
TERMS_AT_ONCE = 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """Counts for every term that occurs in a toxic training document, plus 140 kB of weights."""

    counts: TermCounts
    weights: Weights | None

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's toxicity probability, or 0 if the text has no words or the model is untrained."""
        if self.weights is None:
            return np.zeros(len(texts))
        windows = Windows.over(texts)
        evidence = self.counts.evidence(self.counts.of(hash_terms(windows.spellings)))
        vocab_features = np.concatenate(
            [network.embed(self.weights, Buckets.of(windows.spellings)), evidence]
        )
        mask = windows.present
        logits = np.zeros(len(windows.owners))
        for batch in batch_slices(len(logits), WINDOWS_AT_ONCE):
            features = vocab_features.take(windows.words[:, batch], axis=1)
            logits[batch] = network.compute_logits(
                self.weights, features, mask[:, batch]
            )
        return pooling.predict_probabilities(
            self.weights["pooling"],
            pooling.select_top_logits(logits, windows.owners, len(texts)),
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    hidden_size: int = 8,
    epochs: int = 3,
) -> ToxicityModel:
    """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1, using only their text as input.

    Terms are counted across all labelled documents. Only terms found in a toxic document are kept, since the others
    carry no evidence. The weights are fitted on a few windows from each of at most ``max_documents`` documents.
    Null labels are ignored and conflicting labels resolve to toxic. With no toxic examples, every score is 0.
    """
    ship_library(docs.sparkSession)
    texts = docs.select("doc_id", encode_utf8("text").alias("text"))
    valid_labels = join_labels(
        docs.select("doc_id"), labels.filter(col("toxic").isin(0, 1)), "toxic"
    )
    toxic_share = valid_labels.agg(
        (count_if(col("toxic") == 1) + 1) / (count("*") + 2)
    ).first()[0]
    counts = _count_terms(join_labels(texts, valid_labels, "toxic"), toxic_share)

    sample = bounded_sample(valid_labels, max_documents, "doc_id")
    select_candidates = functools.partial(
        _select_candidate_windows, docs.sparkSession.sparkContext.broadcast(counts)
    )
    candidates = join_labels(texts, sample, "toxic").mapInArrow(
        select_candidates, "windows array<binary>, toxic int"
    )
    candidates = candidates.filter(
        array_max(transform("windows", lambda window: length(window)))
        <= MAX_WINDOW_BYTES
    )
    examples = (
        candidates.distinct()
        .orderBy(xxhash64("windows", "toxic"))
        .limit(max_documents)
        .toArrow()
    )
    windows = examples["windows"].to_pylist()
    toxic = examples["toxic"].to_numpy()
    if not toxic.any():
        return ToxicityModel(counts, None)
    weights = _fit_network(
        counts, [doc_windows[0] for doc_windows in windows], toxic, hidden_size, epochs
    )
    return ToxicityModel(
        counts, {**weights, "pooling": _fit_pooling(counts, weights, windows, toxic)}
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1, pooled from the text's most toxic sliding windows.

    Null and empty texts score 0. Duplicate input rows produce duplicate output rows.
    """
    return docs.select("doc_id", _build_score_column(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score below the threshold, keeping all columns. Requires no shuffle."""
    return docs.filter(_build_score_column(docs, model) < threshold)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        "double",
        "text",
        CHUNK_BYTES,
    )


def _count_terms(texts: DataFrame, toxic_share: float) -> TermCounts:
    partial_counts = texts.mapInArrow(
        _partial_term_counts, "term bigint, toxic bigint, clean bigint"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    totals = checkpoint(totals.filter("toxic > 0")).frame
    if (shards := -(-totals.count() // TERMS_AT_ONCE)) > 1:
        return TermCounts(_store_counts(totals, shards), toxic_share)
    arrow_totals = totals.toArrow()
    hashes = arrow_totals["term"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    toxic, clean = (
        arrow_totals[name].to_numpy().astype(np.float32)[order]
        for name in ("toxic", "clean")
    )
    return TermCounts(InMemoryCounts(hashes[order], toxic, clean), toxic_share)


def _store_counts(totals: DataFrame, shards: int) -> MemoryMappedCounts:
    table = HashArrays.planned(totals.sparkSession, "terms", shards, measures=2)

    @arrow_udf("bigint")
    def get_shard_id(terms: pa.Array) -> pa.Array:
        return pa.array(
            (hash_ngrams([terms.to_numpy().view(np.uint64)]) % shards).view(np.int64)
        )

    def write_shard(rows: pa.Table) -> pa.Table:
        columns = np.stack(
            [rows[name].to_numpy() for name in ("term", "toxic", "clean")]
        ).view(np.uint64)
        table.write(rows["shard"][0].as_py(), Tally(columns[:1], columns[1:]))
        return rows.select(["shard"])[:1]

    totals.withColumn("shard", get_shard_id("term")).groupBy("shard").applyInArrow(
        write_shard, "shard bigint"
    ).collect()
    return MemoryMappedCounts(table.published(totals.sparkSession))


def _partial_term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_chunks(batch["text"], CHUNK_BYTES):
            words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
            labels, doc_indices = batch["toxic"][
                rows
            ].to_numpy(), lengths_to_segment_ids(words.counts)
            for hashes in hash_terms(words.distinct):
                terms, word_to_term = np.unique(hashes, return_inverse=True)
                pairs = np.sort(doc_indices << 32 | word_to_term[words.indices])
                pair_docs, pair_terms = np.divmod(pairs[changes(pairs)], 2**32)
                toxic, clean = (
                    np.bincount(
                        pair_terms[labels[pair_docs] == label], minlength=len(terms)
                    )
                    for label in (1, 0)
                )
                yield pa.record_batch(
                    {"term": terms.view(np.int64), "toxic": toxic, "clean": clean}
                )


def _select_candidate_windows(
    counts: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select each document's windows with the strongest word-level evidence. Clean documents yield hard negatives."""
    for batch in batches:
        for rows, texts in iter_chunks(batch["text"]):
            labels, windows = batch["toxic"][rows].to_numpy(), Windows.over(texts)
            word_scores = windows.evidence_from_others(counts.value, labels).sum(0)
            window_scores = np.sort(word_scores, axis=0)[-TELLING_WORDS:].sum(0)
            top_windows = pooling.select_top_windows(
                window_scores, windows.owners, len(texts)
            )
            candidates = pa.array(
                [list(map(windows.text, ids[ids >= 0])) for ids in top_windows.T],
                pa.list_(pa.binary()),
            )
            yield pa.record_batch(
                {"windows": candidates, "toxic": labels.astype(np.int32)}
            )


def _fit_network(
    counts: TermCounts,
    texts: list[bytes],
    labels: np.ndarray,
    hidden_size: int,
    epochs: int,
) -> Weights:
    batches = []
    for rows in np.array_split(
        np.arange(len(texts)), -(-len(texts) // TRAINING_WINDOWS)
    ):
        windows = Windows.over([texts[row] for row in rows])
        evidence = windows.evidence_from_others(counts, labels[rows])
        batches.append(
            (
                Buckets.of(windows.spellings),
                windows.words,
                windows.present,
                evidence,
                labels[rows],
            )
        )
    weights = network.init_weights(hidden_size, np.random.default_rng(0))

    def compute_gradients(step: int) -> Weights:
        return network.loss_and_gradients(weights, *batches[step % len(batches)])[1]

    optimize_adamw(
        weights, compute_gradients, MIN_STEPS + epochs * len(batches), rate=0.02
    )
    return weights


def _fit_pooling(
    counts: TermCounts,
    weights: Weights,
    candidates: list[list[bytes]],
    labels: np.ndarray,
) -> np.ndarray:
    texts = [text for doc_windows in candidates for text in doc_windows]
    doc_indices = lengths_to_segment_ids(get_lengths(candidates))
    logits = np.zeros(len(texts))
    for batch in batch_slices(len(texts), WINDOWS_AT_ONCE):
        windows = Windows.over(texts[batch])
        embeddings = network.embed(weights, Buckets.of(windows.spellings)).take(
            windows.words, axis=1
        )
        features = np.concatenate(
            [
                embeddings,
                windows.evidence_from_others(counts, labels[doc_indices[batch]]),
            ]
        )
        logits[batch] = network.compute_logits(weights, features, windows.present)
    return pooling.fit_pooling(
        pooling.select_top_logits(logits, doc_indices, len(candidates)), labels
    )
