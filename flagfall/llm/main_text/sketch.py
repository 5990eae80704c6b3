"""Find the few n-grams that a host's groups may share, using sketches under a quarter the size of the full hashes.

Each n-gram is hashed to one of the host's slots, and a group's sketch is its set of occupied slots: a sparse Bloom
filter with one hash function. Equal n-grams map to the same slot, so an n-gram whose slot no other group occupies is
unique to its group. False positives are possible, so n-grams in shared slots must still be compared by full hash.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from flagfall.llm.support.arrays import changes, mix64

SLOTS_PER_BYTE = 4


@dataclass(frozen=True)
class Slots:
    """A host's hash slots, partitioned into ``shards`` of ``width`` slots each. A shard's n-grams fit in one task."""

    shards: int
    width: int

    @classmethod
    def of(cls, host_bytes: int, num_shards: int) -> "Slots":
        return cls(num_shards, SLOTS_PER_BYTE * host_bytes // num_shards + 1)

    def shards_of(self, ngram_hashes: np.ndarray) -> np.ndarray:
        return self._slots_of(ngram_hashes) // self.width

    def sketch(self, ngram_hashes: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        """Return the IDs of the shards that the n-grams map to, and a sketch for each."""
        slots = np.sort(self._slots_of(ngram_hashes))
        shard_ids, slot_offsets = np.divmod(slots[changes(slots)], self.width)
        starts = np.flatnonzero(changes(shard_ids))
        return shard_ids[starts], list(
            map(_encode_slots, np.split(slot_offsets, starts)[1:])
        )

    def may_hold(
        self,
        shard_ids: Sequence[int],
        sketches: Sequence[bytes],
        ngram_hashes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the n-grams whose slots are occupied in the given shards' sketches."""
        occupied_slots = [
            np.int64(shard_id * self.width) + _decode_slots(sketch)
            for shard_id, sketch in zip(shard_ids, sketches, strict=True)
        ]
        return pd.Index(self._slots_of(ngram_hashes)).isin(
            np.concatenate([np.empty(0, np.int64), *occupied_slots])
        )

    def _slots_of(self, ngram_hashes: np.ndarray) -> np.ndarray:
        return (
            mix64(ngram_hashes.view(np.uint64)) % np.uint64(self.shards * self.width)
        ).view(np.int64)


def find_shared_slots(sketches: Sequence[bytes]) -> list[bytes]:
    """Filter each of a shard's sketches to the slots that are also occupied in another sketch."""
    occupied_slots = list(map(_decode_slots, sketches))
    all_slots = np.sort(np.concatenate(occupied_slots))
    shared_slots = pd.Index(all_slots[~changes(all_slots)]).unique()
    return [
        _encode_slots(slots[shared_slots.get_indexer(slots) >= 0])
        for slots in occupied_slots
    ]


def compress_bytes(data: bytes, level: int) -> bytes:
    return len(data).to_bytes(4) + pa.Codec("zstd", level).compress(data, asbytes=True)


def decompress_bytes(data: bytes) -> bytes:
    return pa.decompress(data[4:], int.from_bytes(data[:4]), "zstd", asbytes=True)


def _encode_slots(slots: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress ascending slots. Byte shuffling groups the mostly zero high bytes."""
    return compress_bytes(
        np.diff(slots, prepend=0)
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T.tobytes(),
        level=1,
    )


def _decode_slots(sketch: bytes) -> np.ndarray:
    deltas = (
        np.frombuffer(decompress_bytes(sketch), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<u4")
    )
    return np.cumsum(deltas, dtype=np.uint32)
