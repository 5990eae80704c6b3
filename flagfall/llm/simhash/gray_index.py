"""A hierarchical index for Hamming distance search over one page of 64-bit codes (Tang et al., EDBT 2015).

Codes that are adjacent in Gray order share many bits. Each node stores a mask and a pattern for the bits
common to all codes in its subtree, excluding those stored by its ancestors. A search accumulates the Hamming
distance as it descends, and prunes a subtree as soon as the distance exceeds the limit.
"""

from dataclasses import dataclass

import numpy as np

FAN_OUT = 4


@dataclass(frozen=True)
class GrayIndex:
    """A search tree stored as (masks, patterns) per level, from the root down to one leaf per code."""

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, codes: np.ndarray) -> "GrayIndex":
        """Build an index from unsigned codes sorted by Gray rank."""
        levels, set_in_all, set_in_any = [], codes, codes
        while len(set_in_all) > 1:
            shared_mask = ~(set_in_all ^ set_in_any)
            pattern = set_in_all
            group_starts = np.arange(0, len(pattern), FAN_OUT)
            set_in_all = np.bitwise_and.reduceat(set_in_all, group_starts)
            set_in_any = np.bitwise_or.reduceat(set_in_any, group_starts)
            node_mask = (
                shared_mask
                & np.repeat(set_in_all ^ set_in_any, FAN_OUT)[: len(shared_mask)]
            )
            levels.append((node_mask, pattern & node_mask))
        return cls([(~(set_in_all ^ set_in_any), set_in_all), *reversed(levels)])

    def search(
        self, queries: np.ndarray, max_distance: int, prefix_bits: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and code indices of all pairs within ``max_distance`` whose top ``prefix_bits`` match."""
        suffix_mask = np.uint64(2 ** (64 - prefix_bits) - 1)
        query_indices = np.arange(len(queries))
        node_indices = np.zeros_like(query_indices)
        distances = np.zeros(len(queries), np.uint8)
        for masks, patterns in self.levels:
            children = node_indices[:, None] * FAN_OUT + np.arange(FAN_OUT)
            diff_bits = queries[query_indices, None] ^ patterns.take(
                children, mode="clip"
            )
            diff_bits &= masks.take(children, mode="clip")
            accumulated = distances[:, None] + np.bitwise_count(diff_bits)
            matches = np.nonzero(
                (children < len(masks))
                & (accumulated <= max_distance)
                & (diff_bits <= suffix_mask)
            )
            query_indices = query_indices[matches[0]]
            node_indices = children[matches]
            distances = accumulated[matches]
        return query_indices, node_indices
