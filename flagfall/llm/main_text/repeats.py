"""Find long substrings shared across pages, using a suffix array of their concatenated token streams.

A long repeated substring is the union of its n-grams, where n is the minimum repeat length. Suffixes that start with
the same n-gram form an interval of the suffix array, so they only need to be sorted by their first n tokens.
"""

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd

from flagfall.llm.main_text.outline import Outline
from flagfall.llm.support.arrays import (
    GOLDEN_RATIO_64,
    changes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from flagfall.llm.support.text import WHITESPACE_SPLIT_TABLE, Words, compute_hashes

_NUMBER = re.compile(rb"00+")
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"0" * 9)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first ``depth`` tokens, and a mask of where that prefix changes.

    Uses prefix doubling (Manber and Myers, 1993), stopping at the required depth. Ties stay in text order.
    """
    keys = tokens.astype(np.int64) - tokens.min(initial=0) + 1
    sorted_depth = 1
    while sorted_depth < depth:
        ranks = _rank_keys(keys)
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks * (ranks.max(initial=0) + 1)
        keys[:-step] += ranks[step:]
        sorted_depth += step
    order = np.sort(
        _rank_keys(keys, 2**62 // (len(keys) + 1)) * len(keys) + np.arange(len(keys))
    ) % len(keys)
    return order, changes(keys[order])


def _rank_keys(keys: np.ndarray, limit: int = 2**31) -> np.ndarray:
    """Return the keys' 1-based dense ranks. If all keys are below ``limit``, return them unchanged to avoid a sort."""
    if keys.max(initial=0) < limit:
        return keys
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(changes(keys[order]))
    return ranks


class TokenStream:
    """The concatenated tokens of the pages' blocks. Ignores case, and normalizes numbers since templates fill in dates.

    Each block is padded with enough marker tokens for its element to contain at least one n-gram (``piece``).
    N-grams never cross block boundaries. A block's context (``setting``) is its page layout and element signature.
    """

    def __init__(self, pages: Sequence[Outline], ngram_size: int):
        self.piece_length = ngram_size
        self.marks = ngram_size // 2
        texts = [
            f"<{page.boxes[block.box].signature}> " * self.marks
            + block.text
            + " </>" * self.marks
            for page in pages
            for block in page.blocks
        ]
        normalized_texts = [
            _NUMBER.sub(b"0", text.encode().translate(_DIGITS_AS_ZERO))
            for text in texts
        ]
        self.words = Words.of(normalized_texts, WHITESPACE_SPLIT_TABLE)
        self.blocks_per_page = [len(page.blocks) for page in pages]
        self.pages = np.repeat(
            lengths_to_segment_ids(self.blocks_per_page), self.words.counts
        )
        contexts = [
            f"{page.layout} {page.boxes[block.box].signature}"
            for page in pages
            for block in page.blocks
        ]
        self.settings = compute_hashes([context.encode() for context in contexts]).view(
            np.int64
        )
        self.starts_piece = np.zeros(len(self.pages), bool)
        self.starts_piece[
            concat_ranges(
                lengths_to_offsets(self.words.counts)[:-1],
                self.words.counts - ngram_size + 1,
            )
        ] = True

    def pages_with_piece(self) -> np.ndarray:
        """Count the pages containing the n-gram that starts at each position, or 0 where no n-gram starts."""
        order, is_interval_start = build_suffix_array(
            self.words.indices, self.piece_length
        )
        interval_ids = np.cumsum(is_interval_start) - 1
        counts = np.empty(len(order), np.int64)
        counts[order] = np.bincount(
            interval_ids[is_interval_start | changes(self.pages[order])]
        )[interval_ids]
        return counts * self.starts_piece

    def piece_names(self) -> np.ndarray:
        """Hash the n-gram that starts at each position. Hashes are comparable across streams."""
        token_hashes = compute_hashes(self.words.distinct)[self.words.indices]
        ngram_hashes = token_hashes.copy()
        for shift in range(1, self.piece_length):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes[:-shift] += token_hashes[shift:]
        return (ngram_hashes * self.starts_piece).view(np.int64)

    def placed_names(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return a composite (n-gram, context) key for each position, followed by each block's context hash."""
        return np.append(
            ngram_hashes ^ np.repeat(self.settings, self.words.counts), self.settings
        )

    def pages_with_placed(
        self, composite_keys: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Count the distinct pages for each key from :meth:`placed_names`, optionally restricted to ``indices``."""
        key_codes = pd.factorize(composite_keys[indices])[0]
        page_ids = np.append(self.pages, lengths_to_segment_ids(self.blocks_per_page))[
            indices
        ]
        return np.bincount(
            pd.unique(key_codes * len(self.blocks_per_page) + page_ids)
            // len(self.blocks_per_page)
        )[key_codes]

    def per_word(self, ngram_values: np.ndarray) -> list[list[np.ndarray]]:
        """Return the maximum value among the n-grams covering each word, nested by page and block."""
        max_values = ngram_values.copy()
        for shift in range(1, self.piece_length):
            np.maximum(
                max_values[shift:], ngram_values[:-shift], out=max_values[shift:]
            )
        offsets = lengths_to_offsets(self.words.counts).tolist()
        blocks = (
            max_values[start + self.marks : end - self.marks]
            for start, end in zip(offsets, offsets[1:])
        )
        return [[next(blocks) for _ in range(count)] for count in self.blocks_per_page]
