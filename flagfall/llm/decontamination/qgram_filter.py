"""Lossless approximate passage matching against a block of benchmark items (Rasmussen, Stoye and Myers, 2006).

By the q-gram lemma, a passage of n characters that matches with at most k edits shares at least
n + 1 - (k + 1) q character q-grams with the text, and these lie on at most k + 1 adjacent diagonals. Shared
q-grams are therefore counted in overlapping diagonal bands, and only regions that reach this threshold are aligned.
Verbatim quotes, which may be shorter than a passage, are looked up by their 64-bit word n-gram hash.
"""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from flagfall.llm.support.arrays import (
    GOLDEN_RATIO_64,
    changes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    mix64,
    batch_slices,
    find_true_runs,
)
from flagfall.llm.support.text import SPACE, all_characters, to_code_points, get_lengths

HITS_AT_ONCE, ALIGNMENTS_AT_ONCE = 2**20, 2**13
# Odd multiplier for 32-bit polynomial hashes. Collisions can add candidates but never cause false negatives.
MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchThresholds:
    """Contamination thresholds: a text matches an item if it contains one of the item's passages with at most
    ``error_rate`` edits per character, or ``quote_words`` of its consecutive words verbatim.

    Passages are sliding windows with a stride of one character. A shorter item is a single passage, with its edit
    budget capped so that at least one q-gram stays intact. Items shorter than ``min_length`` are ignored because they
    occur in clean text by chance. Lengths are measured in normalized characters.
    """

    passage_length: int = 80
    error_rate: float = 0.1
    q: int = 8
    min_length: int = 24
    quote_words: int = 13

    def __post_init__(self):
        if not self.q <= self.min_length <= self.passage_length or self.quote_words < 1:
            raise ValueError(
                "Expected q <= min_length <= passage_length, and quote_words >= 1"
            )

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(
            np.floor(self.error_rate * length + 1e-9), length // self.q - 1
        ).astype(int)

    @property
    def band_width(self) -> int:
        """Number of diagonals per band. Bands overlap by half, so any k + 1 adjacent diagonals fit in one band."""
        return 2 * max(int(self.edit_budget(self.passage_length)), 1)


@dataclass(frozen=True)
class Normalized:
    """Concatenated texts, normalized to single-spaced lowercase alphanumeric words and zero-padded on both sides."""

    characters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], gap: int) -> "Normalized":
        normalized = _build_normalization_table().take(
            to_code_points((" " * gap).join(["", *texts, ""]))
        )
        gap_starts = lengths_to_offsets(get_lengths(texts) + gap)
        normalized[gap_starts[:, None] + np.arange(gap)] = 0
        normalized = normalized[
            (normalized != SPACE) | (np.roll(normalized, 1) > SPACE)
        ]
        gap_starts = np.flatnonzero(normalized == 0)[::gap]
        has_trailing_space = normalized[gap_starts[1:] - 1] == SPACE
        normalized[gap_starts[1:][has_trailing_space] - 1] = 0
        return cls(
            normalized,
            gap_starts[:-1] + gap,
            np.diff(gap_starts) - gap - has_trailing_space,
        )

    def quotes(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of every n-gram of ``words`` words within a single text."""
        is_alnum = self.characters > SPACE
        starts, ends = find_true_runs(is_alnum)
        char_hashes = mix64(
            concat_ranges(0, ends - starts).view(np.uint64) << 32
            | self.characters[is_alnum]
        )
        word_hashes = mix64(
            np.add.reduceat(char_hashes, lengths_to_offsets(ends - starts)[:-1])
        )
        hashes = np.zeros(max(len(starts) - words + 1, 0), np.uint64)
        for shift in range(words):
            hashes += word_hashes[shift : shift + len(hashes)]
            hashes *= GOLDEN_RATIO_64
        text_ids = np.searchsorted(self.starts, starts, "right") - 1
        valid_indices = np.flatnonzero(text_ids[: len(hashes)] == text_ids[words - 1 :])
        return hashes[valid_indices], text_ids[valid_indices]


class PassageIndex:
    """Inverted index of the benchmark items' q-gram hashes. Positions are offsets into ``items.characters``."""

    def __init__(self, texts: Sequence[str], thresholds: MatchThresholds):
        self.sensitivity = thresholds
        self.items = Normalized.of(texts, thresholds.passage_length)
        starts = self.items.starts
        lengths = self.items.lengths
        q = thresholds.q
        is_indexable = lengths >= thresholds.min_length
        self.passage_length = np.minimum(lengths, thresholds.passage_length)
        self.budget = thresholds.edit_budget(self.passage_length)

        passage_counts = is_indexable * (lengths - self.passage_length + 1)
        self.passage_item = lengths_to_segment_ids(passage_counts).astype(np.int32)
        self.passage_start = concat_ranges(starts, passage_counts)

        hashes, item_ids = self.items.quotes(thresholds.quote_words)
        quotes = np.stack([hashes, item_ids.astype(np.uint64)])[
            :, is_indexable[item_ids]
        ]
        self.quote_hash, self.quote_item = np.ascontiguousarray(
            np.unique(quotes, axis=1)
        )

        qgram_counts = is_indexable * (lengths - q + 1)
        positions = concat_ranges(starts, qgram_counts)
        self.needed_at, self.reach_at = np.zeros(
            (2, len(self.items.characters)), np.int32
        )
        self.needed_at[positions] = np.repeat(
            self.passage_length + 1 - (self.budget + 1) * q, qgram_counts
        )
        self.reach_at[positions] = np.repeat(self.passage_length - q, qgram_counts)
        self.fewest_needed = int(
            self.needed_at[positions].min(initial=thresholds.passage_length)
        )

        self.bits = min(len(positions).bit_length() + 4, 22)
        buckets = self._buckets(self.items.characters)[positions]
        self.postings = positions[np.argsort(buckets)]
        self.bucket_starts = lengths_to_offsets(
            np.bincount(buckets, minlength=2**self.bits)
        ).astype(np.int32)
        self.is_filled = np.diff(self.bucket_starts) > 0

    def matches(self, texts: Sequence[str]) -> list[dict[int, int]]:
        """Return a dict per text, mapping each item index matched by passage or quote to its minimum edit distance."""
        normalized = Normalized.of(texts, self.sensitivity.passage_length)
        results: list[dict[int, int]] = [{} for _ in texts]
        for diagonals, passage_ids in self._candidates(normalized.characters):
            for batch in batch_slices(len(passage_ids), ALIGNMENTS_AT_ONCE):
                item_ids = self.passage_item[passage_ids[batch]]
                starts = self.passage_start[passage_ids[batch]]
                distances, ends = self._align(
                    normalized.characters,
                    starts,
                    self.passage_length[item_ids],
                    diagonals[batch],
                )
                text_ids = np.searchsorted(normalized.starts, ends) - 1
                for text_id, item_id, distance in (
                    np.stack([text_ids, item_ids, distances])
                    .T[distances <= self.budget[item_ids]]
                    .tolist()
                ):
                    results[text_id][item_id] = min(
                        distance, results[text_id].get(item_id, distance)
                    )
        for text_id, item_id in self._quoted(normalized):
            results[text_id][item_id] = 0
        return results

    def _quoted(self, normalized: Normalized) -> Iterator[tuple[int, int]]:
        """Yield the text index and item index of each verbatim quote."""
        if not len(self.quote_hash):
            return
        hashes, text_ids = normalized.quotes(self.sensitivity.quote_words)
        starts = np.searchsorted(self.quote_hash, hashes)
        is_match = self.quote_hash.take(starts, mode="clip") == hashes
        stops = np.searchsorted(self.quote_hash, hashes[is_match], "right")
        for text_id, start, stop in set(
            zip(
                text_ids[is_match].tolist(),
                starts[is_match].tolist(),
                stops.tolist(),
                strict=True,
            )
        ):
            yield from (
                (text_id, item_id) for item_id in self.quote_item[start:stop].tolist()
            )

    def _buckets(self, characters: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(characters) - self.sensitivity.q + 1, 0), np.uint32)
        for shift in range(self.sensitivity.q):
            hashes += characters[shift : shift + len(hashes)]
            hashes *= MULTIPLIER
        return hashes >> 32 - self.bits

    def _hits(self, characters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of all q-gram hits, in bounded batches that overlap by a full match."""
        buckets = self._buckets(characters)
        positions = np.flatnonzero(self.is_filled.take(buckets))
        posting_starts = self.bucket_starts.take(buckets[positions])
        counts = self.bucket_starts.take(buckets[positions] + 1) - posting_starts
        batch_starts = np.flatnonzero(
            changes(lengths_to_offsets(counts)[:-1] // HITS_AT_ONCE)
        ).tolist()
        overlap = self.sensitivity.passage_length + self.sensitivity.band_width
        for start, stop in zip(
            batch_starts, [*batch_starts[1:], len(positions)], strict=False
        ):
            batch = slice(start, stop + overlap)
            yield np.repeat(positions[batch], counts[batch]), self.postings[
                concat_ranges(posting_starts[batch], counts[batch])
            ]

    def _candidates(
        self, characters: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the lowest diagonal of each band, paired with the passages that reach the hit threshold in it."""
        width = self.sensitivity.band_width
        size = len(self.items.characters)
        for text_positions, item_positions in self._hits(characters):
            for shift in (0, width // 2):
                hits = np.sort(
                    (text_positions - item_positions + shift) // width * size
                    + item_positions
                )
                spans = (
                    hits[self.fewest_needed - 1 :]
                    - hits[: max(len(hits) - self.fewest_needed + 1, 0)]
                )
                dense_starts = np.flatnonzero(spans < self.sensitivity.passage_length)
                bands, first_positions = np.divmod(hits[dense_starts], size)
                last_positions = (
                    hits.take(
                        dense_starts + self.needed_at[first_positions] - 1, mode="clip"
                    )
                    - bands * size
                )
                starts = bands * size + np.searchsorted(
                    self.passage_start, last_positions - self.reach_at[first_positions]
                )
                stops = bands * size + np.searchsorted(
                    self.passage_start, first_positions, "right"
                )
                starts, stops = starts[starts < stops], stops[starts < stops]
                # Both bounds are non-decreasing, so clamping each start to the previous stop deduplicates passages.
                starts[1:] = np.maximum(starts[1:], stops[:-1])
                bands, passage_ids = np.divmod(
                    concat_ranges(starts, stops - starts), size
                )
                yield bands * width - shift, passage_ids

    def _align(
        self,
        characters: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and end offset in the text of each passage's best banded semi-global alignment."""
        width = self.sensitivity.band_width
        max_length = int(lengths.max())
        passage_chars = self.items.characters.take(
            np.arange(max_length)[:, None] + starts
        )
        text_chars = characters.take(
            np.arange(max_length + width)[:, None] + starts + diagonals, mode="clip"
        )
        costs = np.zeros((width, len(starts)), np.int16)
        final_costs = costs.copy()
        for row in range(max_length):
            deletion_costs = costs[1:] + 1
            costs += text_chars[row : row + width] != passage_chars[row]
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for insertions in (2**power for power in range((width - 1).bit_length())):
                np.minimum(
                    costs[insertions:],
                    costs[:-insertions] + insertions,
                    out=costs[insertions:],
                )
            completed = np.flatnonzero(lengths == row + 1)
            final_costs[:, completed] = costs[:, completed]
        return final_costs.min(0), starts + diagonals + lengths + final_costs.argmin(0)


@functools.cache
def _build_normalization_table() -> np.ndarray:
    characters = all_characters()
    table = np.where(
        np.strings.isalnum(characters), characters.view(np.uint32), np.uint32(SPACE)
    )
    uppercase = np.flatnonzero(np.strings.isupper(characters) & (table != SPACE))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table
