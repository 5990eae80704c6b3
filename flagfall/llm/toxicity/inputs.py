"""Per-word input features for the network: word hashes, byte trigrams and label-based term statistics."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from flagfall.llm.perplexity.hash_arrays import HashArrays, HashTableReader
from flagfall.llm.perplexity.tallies import hash_ngrams
from flagfall.llm.support.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    mix64,
)
from flagfall.llm.support.text import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    compute_hashes,
    get_lengths,
)

WINDOW, STRIDE = 32, 24
STEM_BYTES = 6
BUCKET_BITS = 12
# Assumed frequency of a toxicity marker in clean documents, relative to the frequency expected by chance.
MARKER_LEAK = 0.05


def hash_terms(vocab: Sequence[bytes]) -> np.ndarray:
    """Return two rows of hashes: one for whole words and one for stems, which inflected forms share."""
    return np.stack(
        [
            compute_hashes(vocab),
            mix64(compute_hashes([word[:STEM_BYTES] for word in vocab])),
        ]
    )


@dataclass(frozen=True)
class InMemoryCounts:
    """In-memory term counts, sorted by term hash."""

    hashes: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray

    def of(self, terms: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros((2, *terms.shape), np.float32)
        indices = np.searchsorted(self.hashes, terms).clip(max=len(self.hashes) - 1)
        return np.stack([self.toxic[indices], self.clean[indices]]) * (
            self.hashes[indices] == terms
        )


@dataclass(frozen=True)
class MemoryMappedCounts:
    """Term counts stored in files that the workers memory-map."""

    table: HashArrays

    def of(self, terms: np.ndarray) -> np.ndarray:
        return (
            HashTableReader(self.table)
            .weights(hash_ngrams([terms.ravel()]))
            .astype(np.float32)
            .reshape(2, *terms.shape)
        )


@dataclass(frozen=True)
class TermCounts:
    """Document frequency of each term in the toxic and clean training documents."""

    table: InMemoryCounts | MemoryMappedCounts
    toxic_share: float

    def of(self, terms: np.ndarray) -> np.ndarray:
        """Return the stacked (toxic, clean) counts, with zeros for unknown terms."""
        return self.table.of(terms)

    def evidence(self, counts: np.ndarray) -> np.ndarray:
        """Return each term's lift and marker score, stacked. Both are 0 if the term doesn't indicate toxicity.

        Lift is the increase in log-odds, smoothed to discount chance co-occurrence. The marker score is the likelihood
        ratio of "almost only in toxic documents" to "independent of the label", which needs few observations.
        """
        (toxic, clean), prior = counts.clip(min=0), self.toxic_share
        lift = np.log((toxic + 2) / (clean * (prior / (1 - prior)) + 2))
        marker_score = toxic * math.log(
            (1 - MARKER_LEAK * (1 - prior)) / prior
        ) + clean * math.log(MARKER_LEAK)
        return np.concatenate(
            [lift.clip(min=0), np.log1p(marker_score.clip(min=0) / 4)]
        )


@dataclass(frozen=True)
class Windows:
    """Sliding word windows over a batch of texts. A text with no words produces no windows.

    ``words`` has shape (time, window) and indexes the vocabulary ``spellings``, which ends in an empty padding token.
    """

    spellings: list[bytes]
    words: np.ndarray
    owners: np.ndarray

    @classmethod
    def over(cls, texts: Sequence[bytes]) -> "Windows":
        tokens = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
        offsets = lengths_to_offsets(tokens.counts)
        window_counts = np.where(
            tokens.counts > 0, 1 + -(-(tokens.counts - WINDOW).clip(min=0) // STRIDE), 0
        )
        doc_indices = lengths_to_segment_ids(window_counts)
        positions = (
            np.arange(WINDOW)[:, None]
            + offsets[doc_indices]
            + STRIDE * concat_ranges(0, window_counts)
        )
        padded = np.append(tokens.indices, len(tokens.distinct))
        word_ids = padded[np.where(positions < offsets[doc_indices + 1], positions, -1)]
        return cls([*tokens.distinct, b""], word_ids, doc_indices)

    @property
    def present(self) -> np.ndarray:
        return self.words != len(self.spellings) - 1

    def text(self, window: int) -> bytes:
        return b" ".join(
            self.spellings[word_id] for word_id in self.words[:, window]
        ).rstrip()

    def evidence_from_others(
        self, counts: TermCounts, labels: np.ndarray
    ) -> np.ndarray:
        """Return leave-one-out evidence for training texts, with shape (feature, time, window).

        Subtracting each text's own counts stops rare words from leaking its label, a signal unavailable at inference.
        """
        own_counts = np.stack([labels, 1 - labels]).astype(np.float32)[
            :, None, None, self.owners
        ]
        return counts.evidence(
            counts.of(hash_terms(self.spellings)).take(self.words, axis=2) - own_counts
        )


@dataclass(frozen=True)
class Buckets:
    """Embedding hash buckets for a vocabulary: one for each word and one for each of its byte trigrams."""

    words: np.ndarray
    trigrams: np.ndarray
    trigram_counts: np.ndarray

    @classmethod
    def of(cls, vocab: Sequence[bytes]) -> "Buckets":
        lengths = get_lengths(vocab)
        byte_values = np.frombuffer(b" ".join([b"", *vocab, b" "]), np.uint8).astype(
            np.uint64
        )
        trigrams = (
            byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
        ) * GOLDEN_RATIO_64
        counts = lengths.clip(min=1)
        hashes = (
            compute_hashes(vocab),
            trigrams[concat_ranges(lengths_to_offsets(lengths + 1)[:-1], counts)],
        )
        return cls(
            *((values >> 64 - BUCKET_BITS).astype(np.intp) for values in hashes), counts
        )
