"""Convert batches of texts to flat arrays of words or code points."""

import itertools
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from flagfall.llm.support.arrays import lengths_to_offsets, find_true_runs

ALL_BYTES = bytes(range(256))
SPACE = ord(" ")
# Matches the seed of Spark's xxhash64, so the hashes are comparable.
HASH_SEED = 42

# Byte translation tables that lowercase A-Z and map word delimiters to spaces.
WHITESPACE_SPLIT_TABLE = ALL_BYTES.lower().translate(
    bytes.maketrans(b"\t\n\v\f\r", b"     ")
)
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in ALL_BYTES.lower()
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order: ``indices`` into the ``distinct`` words, and word ``counts`` per text."""

    distinct: list[bytes]
    indices: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], split_table: bytes) -> "Words":
        joined = b" ".join(texts).translate(split_table)
        starts, ends = find_true_runs(np.frombuffer(joined, np.uint8) != SPACE)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(joined.translate(None, b" ")),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        counts = np.diff(
            np.searchsorted(starts, lengths_to_offsets(get_lengths(texts) + 1))
        )
        return cls(
            words.dictionary.to_numpy(zero_copy_only=False).tolist(),
            words.indices.to_numpy(),
            counts,
        )


def get_lengths(texts: Sequence[Sequence]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64, len(texts))


def compute_hashes(values: Sequence[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte string."""
    return np.fromiter(
        map(xxh64_intdigest, values, itertools.repeat(HASH_SEED)),
        np.uint64,
        len(values),
    )


def decoded(texts: Sequence[bytes]) -> list[str]:
    """Decode the texts as UTF-8, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_characters() -> np.ndarray:
    """Return every code point as a one-character string, for building lookup tables with ``np.strings``."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
