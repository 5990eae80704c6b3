"""Distributed aggregation of weights by n-gram.

A corpus has nearly as many distinct n-grams as words, so one Spark row per n-gram would make the shuffle several
times the size of the text. Instead, tasks pre-aggregate locally and send each shard one compressed packet.
N-grams are hash-partitioned, and even the most frequent takes only one entry per packet, which avoids skew.
"""

import functools
import math
import struct
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from flagfall.llm.support.arrays import changes, mix64

PACKETS = "part bigint, grams binary, weights binary"
NO_PACKETS = pa.schema(
    {"part": pa.int64(), "grams": pa.binary(), "weights": pa.binary()}
).empty_table()
MAX_FAN_OUT = 1024

_HEADER = struct.Struct("<III")


def hash_ngrams(grams: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Return the 64-bit hash of each n-gram, given one row of unsigned integers per position."""
    return functools.reduce(lambda acc, words: mix64(acc + words), grams, np.uint64(0))


@dataclass(frozen=True)
class Tally:
    """Weighted n-grams as unsigned arrays: ``grams`` is (position, entry) and ``weights`` is (measure, entry)."""

    grams: np.ndarray
    weights: np.ndarray

    @classmethod
    def received(cls, packets: pa.Table) -> "Tally":
        grams, weights = (
            [_unpack(cell.as_py()) for cell in packets[name]]
            for name in ("grams", "weights")
        )
        grams = [
            np.vstack([np.cumsum(words[0], dtype=np.uint64), words[1:]])
            for words in grams
        ]
        return cls(np.hstack(grams), np.hstack(weights)).summed()

    def summed(self) -> "Tally":
        """Group by n-gram and sum the weights."""
        group_ids, keys = pd.factorize(hash_ngrams(self.grams))
        unique_indices = np.empty(len(keys), np.intp)
        unique_indices[group_ids] = np.arange(len(group_ids))
        sums = [
            np.bincount(group_ids, measure, len(keys)).astype(np.uint64)
            for measure in self.weights
        ]
        return Tally(self.grams.take(unique_indices, axis=1), np.stack(sums))


@dataclass(frozen=True)
class Sharding:
    """Hash partitioning that routes each n-gram to shard ``key % shards`` in ``hops`` shuffles.

    No task writes more than ``fan_out`` packets at a time, so packets stay large regardless of the shard count.
    """

    fan_out: int
    hops: int

    @classmethod
    def into(cls, shards: float) -> "Sharding":
        hops = max(math.ceil(math.log(max(shards, 1), MAX_FAN_OUT)), 1)
        return cls(math.ceil(max(shards, 1) ** (1 / hops)), hops)

    @property
    def shards(self) -> int:
        return self.fan_out**self.hops

    def deal(self, tally: Tally, hop: int = 1) -> pa.Table:
        """Partition ``tally`` into packets, resolving one more base-``fan_out`` digit of the shard ID.

        Before the last hop, the unresolved digits are salted per sender to spread the load. Each packet is sorted
        by first word, and first words are delta-encoded, giving mostly 0s and 1s.
        """
        keys = hash_ngrams(tally.grams)
        modulus = self.fan_out**hop
        if not len(keys):
            return NO_PACKETS
        partition_ids = _downcast(
            keys % modulus
            + modulus * (int(keys.sum() >> 32) % (self.shards // modulus))
        )
        sort_order = np.argsort(tally.grams[0])
        sort_order = sort_order[np.argsort(partition_ids[sort_order], kind="stable")]
        offsets = np.flatnonzero(changes(partition_ids[sort_order]))
        grams, weights = (
            np.split(_downcast(values).take(sort_order, axis=1), offsets[1:], axis=1)
            for values in (tally.grams, tally.weights)
        )
        for words in grams:
            words[0, 1:] = np.diff(words[0])
        columns = [
            partition_ids[sort_order[offsets]].astype(np.int64),
            list(map(_pack, grams)),
            list(map(_pack, weights)),
        ]
        return pa.table(columns, schema=NO_PACKETS.schema)

    def gather(
        self, packets: DataFrame, finalize_shard: Callable[[int, Tally], pa.Table]
    ) -> DataFrame:
        """Shuffle packets to their shards and call ``finalize_shard`` with each shard's ID and aggregated tally.

        The callback returns the packets for the next stage.
        """

        def make_repartitioner(hop: int) -> Callable:
            return lambda group: self.deal(Tally.received(group), hop)

        for hop in range(2, self.hops + 1):
            packets = packets.groupBy("part").applyInArrow(
                make_repartitioner(hop), PACKETS
            )
        return packets.groupBy("part").applyInArrow(
            lambda key, group: finalize_shard(key[0].as_py(), Tally.received(group)),
            PACKETS,
        )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()), order="C")


def _pack(values: np.ndarray) -> bytes:
    """Serialize ``values``, compressing each byte plane separately because frequent words have small IDs."""
    values = _downcast(values)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    frames = (pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes)
    return b"".join([_HEADER.pack(*values.shape, values.itemsize), *frames])


def _unpack(packed: bytes) -> np.ndarray:
    n_rows, n_entries, itemsize = _HEADER.unpack_from(packed)
    planes = np.frombuffer(
        pa.decompress(packed[_HEADER.size :], n_rows * n_entries * itemsize, "zstd"),
        np.uint8,
    )
    return (
        np.ascontiguousarray(planes.reshape(itemsize, -1).T)
        .view(f"u{itemsize}")
        .reshape(n_rows, n_entries)
    )
