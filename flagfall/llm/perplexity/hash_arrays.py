"""Count tables stored as sorted hash arrays in the shared folder, one file per shard, memory-mapped by workers.

Each file holds four NumPy arrays: bucket offsets indexed by the top 16 bits of the hash; the next 32 bits of the
sorted hashes; each hash's index into the weight dictionary; and that small dictionary of distinct weights. An
n-gram takes five or six bytes. The false positive rate is about one in 300 million lookups.
"""

import functools
import io
import mmap
import uuid
from dataclasses import dataclass
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pyarrow.fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from flagfall.llm.perplexity.tallies import Tally, hash_ngrams
from flagfall.llm.support.arrays import changes, lengths_to_offsets
from flagfall.runtime.folders import Folder
from flagfall.runtime.scratch import new_scratch_path

ALIGNMENT = 64


@dataclass(frozen=True)
class HashArrays:
    """Handle to a table's shard files. Shards without data have no file and are listed in ``empty``."""

    folder: str
    shards: int
    measures: int
    empty: frozenset[int] = frozenset()

    @classmethod
    def planned(
        cls, spark: SparkSession, label: str, shards: int, measures: int
    ) -> "HashArrays":
        return cls(
            Folder(spark, new_scratch_path(spark, label)).absolute_path(),
            shards,
            measures,
        )

    def write(self, shard: int, tally: Tally) -> None:
        """Write a shard from a worker. The write is atomic and idempotent, so task retries are safe."""
        keys = hash_ngrams(tally.grams)
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        weights = tally.weights.take(sort_order, axis=1)
        weight_ids, _ = pd.factorize(hash_ngrams(weights))
        distinct_weights = np.empty(
            (self.measures, weight_ids.max() + 1), weights.dtype
        )
        distinct_weights[:, weight_ids] = weights
        offsets = lengths_to_offsets(
            np.bincount((keys >> 48).astype(np.intp), minlength=2**16)
        )

        buffer = io.BytesIO()
        for array in (
            offsets,
            (keys >> 16).astype(np.uint32),
            weight_ids,
            distinct_weights,
        ):
            np.save(buffer, array.astype(np.min_scalar_type(array.max())))
            buffer.write(bytes(-buffer.tell() % ALIGNMENT))
        fs, folder = self._file_system()
        fs.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(buffer.getbuffer())
        fs.move(temp_path, f"{folder}/{self._name(shard)}")

    def published(self, spark: SparkSession) -> "HashArrays":
        """Return a handle to the written table, distributing files to executors if they can't be mapped in place."""
        written_files = set(Folder(spark, self.folder).names())
        empty_shards = frozenset(
            shard
            for shard in range(self.shards)
            if self._name(shard) not in written_files
        )
        if not self._is_mounted:
            for shard in sorted(set(range(self.shards)) - empty_shards):
                spark.sparkContext.addFile(f"{self.folder}/{self._name(shard)}")
        return HashArrays(self.folder, self.shards, self.measures, empty_shards)

    def mapped(self, shard: int) -> list[np.ndarray]:
        """Memory-map a shard's arrays on a worker. The OS loads pages on demand and shares them between workers."""
        name = self._name(shard)
        with open(
            (
                f"{self._file_system()[1]}/{name}"
                if self._is_mounted
                else SparkFiles.get(name)
            ),
            "rb",
        ) as file:
            buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        arrays = []
        while buffer.tell() < len(buffer):
            np.lib.format.read_magic(buffer)
            shape, _, dtype = np.lib.format.read_array_header_1_0(buffer)
            arrays.append(np.ndarray(shape, dtype, buffer, buffer.tell()))
            buffer.seek(arrays[-1].nbytes + -arrays[-1].nbytes % ALIGNMENT, io.SEEK_CUR)
        return arrays

    @property
    def _is_mounted(self) -> bool:
        return urlsplit(self.folder).scheme == "file"

    def _file_system(self) -> tuple[pyarrow.fs.FileSystem, str]:
        if self._is_mounted:
            return pyarrow.fs.LocalFileSystem(), self.folder.removeprefix("file:")
        return pyarrow.fs.FileSystem.from_uri(self.folder)

    def _name(self, shard: int) -> str:
        return f"{self.folder.rpartition('/')[2]}-{shard}.npy"


class HashTableReader:
    """Looks up hashes in a table, with an LRU cache of memory-mapped shard files."""

    def __init__(self, table: HashArrays, max_open_files: int = 200):
        self._table = table
        self._mapped = functools.lru_cache(max_open_files)(table.mapped)

    def weights(self, keys: np.ndarray) -> np.ndarray:
        """Return the weights of ``keys`` as a (measure, key) array, with zeros for missing keys."""
        table = self._table
        shards = (keys % table.shards).astype(np.min_scalar_type(table.shards))
        sort_order = np.argsort(shards, kind="stable")
        result = np.zeros((table.measures, len(keys)), np.uint64)
        for key_indices in np.split(
            sort_order, np.flatnonzero(changes(shards[sort_order]))
        )[1:]:
            if (shard := int(shards[key_indices[0]])) not in table.empty:
                offsets, hashes, weight_ids, distinct_weights = self._mapped(shard)
                found, positions = _search_hashes(offsets, hashes, keys[key_indices])
                result[:, key_indices[found]] = distinct_weights.take(
                    weight_ids[positions[found]], axis=1
                )
        return result


def _search_hashes(
    offsets: np.ndarray, hashes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search each key's bucket (its top 16 bits), returning a mask of the keys found and their positions."""
    buckets = (keys >> 48).astype(np.intp)
    fingerprints = (keys >> 16).astype(np.uint32)
    positions = offsets[buckets].astype(np.intp)
    remaining = offsets[buckets + 1].astype(np.intp) - positions
    for _ in range(int(remaining.max()).bit_length()):
        half = remaining >> 1
        positions += half * (hashes.take(positions + half, mode="clip") <= fingerprints)
        remaining -= half
    return (remaining > 0) & (
        hashes.take(positions, mode="clip") == fingerprints
    ), positions
