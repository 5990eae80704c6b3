"""A softmax classifier that predicts a text's domain from its byte trigrams."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from flagfall.llm.support.arrays import (
    to_list_array,
    lengths_to_segment_ids,
    batch_slices,
)
from flagfall.llm.support.learning import Weights, optimize_adamw, softmax
from flagfall.llm.support.rows import bounded_sample, join_labels
from flagfall.llm.support.text import get_lengths
from flagfall.llm.support.workers import apply_text_udf

FEATURE_BITS = 11
TEXT_BATCH_SIZE = 500
# An odd multiplier that spreads trigrams over the high bits of the hash.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class DomainClassifier:
    """Predicts posteriors in the order of ``domains``, followed by one for a catch-all "other" class."""

    domains: tuple[str, ...]
    weights: Weights

    def memberships(self, text: Column | str) -> Column:
        """Return a struct column with the text's whitespace-delimited token count (``n_tokens``) and ``posteriors``."""
        return apply_text_udf(
            self._memberships,
            "struct<n_tokens: bigint, posteriors: array<double>>",
            text,
        )

    def _memberships(self, texts: list[bytes]) -> pa.Array:
        logits = [
            _compute_logits(self.weights, _extract_features(texts[batch]))
            for batch in batch_slices(len(texts), TEXT_BATCH_SIZE)
        ]
        posteriors = softmax(np.concatenate(logits, dtype=np.float64), axis=1)
        token_counts = pa.array([len(text.split()) for text in texts], pa.int64())
        posterior_lists = to_list_array(
            posteriors.ravel(), np.full(len(texts), posteriors.shape[1])
        )
        return pa.StructArray.from_arrays(
            [token_counts, posterior_lists], ["n_tokens", "posteriors"]
        )


def train_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_documents: int = 4000,
    steps: int = 300,
) -> DomainClassifier:
    """Train a classifier on at most ``max_documents`` of the documents that have a ``domain`` in ``labels``.

    Null labels are ignored. A domain with no training examples gets a posterior of 0. With no examples at all, every
    text is classified as "other". Null and empty texts get the classifier's prior.
    """
    labeled_ids = join_labels(docs.select("doc_id"), labels, "domain")
    sampled_docs = join_labels(
        docs.select("doc_id", "text"),
        bounded_sample(labeled_ids, max_documents, "doc_id"),
        "domain",
    )
    feature_rows = sampled_docs.select(
        apply_text_udf(_extract_packed_features, "binary", "text").alias("features"),
        "domain",
    )
    examples = (
        feature_rows.orderBy(xxhash64("features", "domain"))
        .limit(max_documents)
        .toArrow()
    )

    domain_to_class_id = {name: class_id for class_id, name in enumerate(domains)}
    class_ids = np.array(
        [
            domain_to_class_id.get(name, len(domains))
            for name in examples["domain"].to_pylist()
        ],
        np.intp,
    )
    features = np.frombuffer(
        b"".join(examples["features"].to_pylist()), np.float16
    ).reshape(-1, 2**FEATURE_BITS)
    rng = np.random.default_rng(0)
    one_hot = np.eye(len(domains) + 1)
    weights = {
        "features": np.zeros((2**FEATURE_BITS, len(one_hot)), np.float32),
        "bias": np.zeros(len(one_hot)),
    }

    def compute_gradients(_: int) -> Weights:
        batch = rng.integers(0, len(class_ids), 128)
        inputs = features[batch].astype(np.float32)
        errors = (
            softmax(_compute_logits(weights, inputs), axis=1)
            - one_hot[class_ids[batch]]
        ) / len(batch)
        return {"features": inputs.T @ errors.astype(np.float32), "bias": errors.sum(0)}

    optimize_adamw(weights, compute_gradients, steps if len(class_ids) else 0, rate=0.1)
    seen_classes = class_ids if len(class_ids) else [len(domains)]
    weights["bias"][np.setdiff1d(np.arange(len(domains) + 1), seen_classes)] = -np.inf
    return DomainClassifier(tuple(domains), weights)


def _compute_logits(weights: Weights, features: np.ndarray) -> np.ndarray:
    return features @ weights["features"] + weights["bias"]


def _extract_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return a unit-norm vector per text: the square roots of the relative frequencies of its hashed trigrams."""
    lengths = get_lengths(texts) + 2
    byte_values = np.frombuffer(b"  ".join([b"", *texts, b""]), np.uint8).astype(
        np.uint32
    )
    buckets = (
        byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
    ) * HASH_MULTIPLIER >> 32 - FEATURE_BITS
    counts = np.bincount(
        lengths_to_segment_ids(lengths) << FEATURE_BITS | buckets,
        minlength=len(texts) << FEATURE_BITS,
    )
    return np.sqrt(counts.reshape(len(texts), -1) / lengths[:, None], dtype=np.float32)


def _extract_packed_features(texts: list[bytes]) -> pa.Array:
    return pa.array(
        [_extract_features([text]).astype(np.float16).tobytes() for text in texts],
        pa.binary(),
    )
