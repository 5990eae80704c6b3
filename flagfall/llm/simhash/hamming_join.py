"""Find edges connecting all distinct fingerprints within a Hamming distance, without materializing every pair.

1. Split the 64 bits into more blocks than the maximum distance, so similar fingerprints match on some blocks (Manku,
   Jain and Das Sarma, 2007). Each combination of blocks is a blocking key, which prefixes a table of permuted codes.
2. Sort each table globally by Gray rank and split it into pages of bounded size. Equal keys are then
   adjacent, and a hot key spans multiple pages, which avoids task skew.
3. Pair pages that share a key, pruning pairs whose per-page common bits already exceed the maximum distance.
4. Search each pair with the Gray index, and emit only a spanning forest of the matches.
"""

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from flagfall.llm.simhash.gray_index import GrayIndex
from flagfall.llm.support.arrays import to_list_array, batch_slices
from flagfall.llm.support.workers import ship_library
from flagfall.runtime.scratch import checkpoint

QUERY_BATCH_SIZE = 512
# Keys are lengthened, at the cost of more tables, until the expected number of codes per key is within this limit.
CODES_PER_KEY = 1024


@dataclass(frozen=True)
class Blocking:
    """A blocking scheme in which fingerprints within ``max_distance`` match on at least ``agreeing`` blocks."""

    max_distance: int
    agreeing: int

    @classmethod
    def suited_to(cls, num_fingerprints: int, max_distance: int) -> "Blocking":
        if not 0 <= max_distance <= 16:
            raise ValueError(
                "The distance must be from 0 to 16 bits; beyond that, unrelated texts are linked"
            )
        schemes = (
            cls(max_distance, num_key_blocks) for num_key_blocks in itertools.count(1)
        )
        return next(
            scheme
            for scheme in schemes
            if num_fingerprints <= CODES_PER_KEY * 2**scheme.key_bits
        )

    @property
    def key_bits(self) -> int:
        return self.agreeing * (64 // (self.max_distance + self.agreeing))

    def codes(self, fingerprint: Column) -> Iterator[Column]:
        """Yield the fingerprint's permuted code for each table."""
        num_blocks = self.max_distance + self.agreeing
        blocks = list(
            itertools.pairwise(64 * i // num_blocks for i in range(num_blocks + 1))
        )
        for key_blocks in itertools.combinations(blocks, self.agreeing):
            code = lit(0).cast("long")
            for low, high in [
                *key_blocks,
                *(block for block in blocks if block not in key_blocks),
            ]:
                bits = shiftrightunsigned(
                    shiftleft(fingerprint, 64 - high), 64 - high + low
                )
                code = shiftleft(code, high - low).bitwiseOR(bits)
            yield code


def find_spanning_edges(
    fingerprints: DataFrame, blocking: Blocking, page_size: int = 4096
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``parent`` that span each component of similar ``fingerprint`` values."""
    ship_library(fingerprints.sparkSession)
    pages = checkpoint(_build_pages(fingerprints, blocking, page_size)).frame
    left, right = (
        pages.select(
            *(
                col(name).alias(f"{side}_{name}")
                for name in ("page", "codes", "fingerprints")
            )
        )
        for side in ("left", "right")
    )
    pairs = (
        _find_candidate_page_pairs(pages, blocking)
        .join(left, "left_page")
        .join(right, "right_page")
    )
    return pairs.mapInArrow(
        functools.partial(_search_pairs, blocking), "node bigint, parent bigint"
    )


def _build_pages(
    fingerprints: DataFrame, blocking: Blocking, page_size: int
) -> DataFrame:
    codes = posexplode(array(*blocking.codes(col("fingerprint")))).alias(
        "table", "code"
    )
    ranked = fingerprints.select("fingerprint", codes).withColumn("rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    sorted_codes = ranked.repartitionByRange("table", "rank").sortWithinPartitions(
        "table", "rank"
    )
    pages = sorted_codes.mapInArrow(
        functools.partial(_split_into_pages, page_size),
        "table int, mask bigint, pattern bigint, codes array<bigint>, fingerprints array<bigint>",
    )
    return pages.withColumn("page", concat_ws(":", "table", element_at("codes", 1)))


def _split_into_pages(
    page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table_ids = batch["table"].to_numpy()
        codes = batch["code"].to_numpy()
        starts = np.union1d(
            np.arange(0, len(codes), page_size), np.flatnonzero(np.diff(table_ids)) + 1
        )
        sizes = np.diff(starts, append=len(codes))
        set_in_all = np.bitwise_and.reduceat(codes, starts)
        yield pa.record_batch(
            {
                "table": table_ids[starts],
                "mask": ~(set_in_all ^ np.bitwise_or.reduceat(codes, starts)),
                "pattern": set_in_all,
                "codes": to_list_array(codes, sizes),
                "fingerprints": to_list_array(batch["fingerprint"], sizes),
            }
        )


def _find_candidate_page_pairs(pages: DataFrame, blocking: Blocking) -> DataFrame:
    """Pair each page with itself and with pages that may match it. Only its first and last keys can span pages."""
    bounds = [
        shiftrightunsigned(element_at("codes", index), 64 - blocking.key_bits)
        for index in (1, -1)
    ]
    keys = pages.select(
        "table",
        "page",
        "mask",
        "pattern",
        explode(array_distinct(array(*bounds))).alias("key"),
    )
    return (
        keys.alias("a")
        .join(keys.alias("b"), ["table", "key"])
        .filter("a.page <= b.page")
        .filter(
            expr("bit_count((a.pattern ^ b.pattern) & a.mask & b.mask)")
            <= blocking.max_distance
        )
        .selectExpr("a.page AS left_page", "b.page AS right_page")
        .distinct()
    )


def _search_pairs(
    blocking: Blocking, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = batch.select(
            ["left_codes", "right_codes", "left_fingerprints", "right_fingerprints"]
        ).columns
        for row in zip(*columns, strict=True):
            queries, codes, *fingerprints = (cell.values.to_numpy() for cell in row)
            nodes, node_indices = np.unique(
                np.concatenate(fingerprints), return_inverse=True
            )
            index = GrayIndex.of(codes.view(np.uint64))
            roots = np.arange(len(nodes))
            for chunk in batch_slices(len(queries), QUERY_BATCH_SIZE):
                query_idx, code_idx = index.search(
                    queries[chunk].view(np.uint64),
                    blocking.max_distance,
                    blocking.key_bits,
                )
                roots = _union_pairs(
                    roots,
                    node_indices[chunk.start + query_idx],
                    node_indices[len(queries) + code_idx],
                )
            has_parent = nodes[roots] != nodes
            yield pa.record_batch(
                {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
            )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge node pairs with vectorized union-find. ``roots`` maps each node to the smallest node in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
