"""Locally consistent parsing by deterministic coin tossing (Cole and Vishkin, 1986; Sahinalp and Vishkin, 1996).

A text is split into phrases of a few symbols, each phrase is hashed, and the hashes are parsed recursively until
one remains. Whether a symbol starts a phrase depends only on the five preceding and two following symbols. A
passage is therefore split the same way at any offset, except for a few phrases per level at its boundaries.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from flagfall.llm.support.arrays import (
    GOLDEN_RATIO_64,
    changes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from flagfall.llm.support.text import to_code_points, get_lengths

# Enough rounds to reduce 64-bit hashes to six colors, with no two adjacent symbols sharing a color.
COIN_TOSSING_ROUNDS = 4


class ParseLevel(NamedTuple):
    """The phrases at one parse tree level, with their 64-bit hashes and positions in the concatenated texts."""

    names: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    is_whole_text: np.ndarray


def parse(texts: Sequence[str]) -> Iterator[ParseLevel]:
    """Yield parse levels bottom-up. Each level at least halves a text's symbol count, until one phrase remains."""
    hashes = to_code_points("".join(texts)).astype(np.uint64)
    starts, lengths = np.arange(len(hashes)), np.ones(len(hashes), np.int32)
    is_text_start = np.zeros(len(hashes) + 1, bool)
    is_text_start[lengths_to_offsets(get_lengths(texts))] = True
    is_text_start = is_text_start[:-1]
    while len(hashes):
        # Run-length encode first, because coin tossing requires adjacent symbols to differ.
        run_starts = np.flatnonzero(changes(hashes) | is_text_start)
        symbols = mix64(
            hashes[run_starts]
            + GOLDEN_RATIO_64 * np.diff(run_starts, append=len(hashes)).view(np.uint64)
        )
        boundaries = np.flatnonzero(
            _find_phrase_starts(symbols, is_text_start[run_starts])
        )
        symbols += GOLDEN_RATIO_64 * concat_ranges(
            0, np.diff(boundaries, append=len(run_starts))
        ).view(np.uint64)
        hashes = np.add.reduceat(mix64(symbols), boundaries)

        phrase_starts = run_starts[boundaries]
        starts, lengths, is_text_start = (
            starts[phrase_starts],
            np.add.reduceat(lengths, phrase_starts),
            is_text_start[phrase_starts],
        )
        is_root = is_text_start & np.roll(is_text_start, -1)
        yield ParseLevel(hashes, starts, lengths, is_root)
        hashes, starts, lengths, is_text_start = (
            values[~is_root] for values in (hashes, starts, lengths, is_text_start)
        )


def _find_phrase_starts(symbols: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return a mask of text starts and local color maxima, skipping maxima that would create a one-symbol phrase."""
    colors = symbols
    for _ in range(COIN_TOSSING_ROUNDS):
        diff_bits = colors ^ np.roll(colors, 1)
        diff_bits[is_text_start] = 1
        lowest_bit = diff_bits & -diff_bits
        colors = 2 * np.bitwise_count(lowest_bit - 1) + (colors & lowest_bit != 0)
    is_local_max = (colors > np.roll(colors, 1)) & (colors > np.roll(colors, -1))
    return is_text_start | (
        is_local_max & ~np.roll(is_text_start, 1) & ~np.roll(is_text_start, -1)
    )
