"""BK-trees over 64-bit fingerprints, built and searched level by level on flat arrays.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query
at distance d from a node only needs to follow the edges from d - radius to d + radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stillwatch.llm.batches import spans

_NUM_DISTANCES = 65
_VISIT_BATCH_SIZE = 2**17


class BkForest(NamedTuple):
    """A forest with one BK-tree per distinct value of ``fingerprint & mask``.

    ``nodes`` holds the roots, sorted by masked value, followed by one child per entry of the
    sorted ``edges`` array. Each edge is encoded as ``65 * parent_index + distance_to_parent``.
    """

    mask: int
    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, mask: int = 0) -> BkForest:
        """Build a forest from unsigned fingerprints, dropping duplicates."""
        remaining = np.unique(fingerprints)
        slot_keys = remaining & np.uint64(mask)
        nodes = [remaining[:0]]
        edges = [np.empty(0, np.int32)]
        num_nodes = 0
        while len(remaining):
            unique_keys, first_idx, parent_idx = np.unique(
                slot_keys, return_index=True, return_inverse=True
            )
            nodes.append(remaining[first_idx])
            if num_nodes:
                edges.append(unique_keys.astype(np.int32))
            distance = np.bitwise_count(remaining ^ nodes[-1][parent_idx])
            slot_keys = ((num_nodes + parent_idx) * _NUM_DISTANCES + distance)[
                distance > 0
            ]
            remaining = remaining[distance > 0]
            num_nodes += len(unique_keys)
        return cls(mask, np.concatenate(nodes), np.concatenate(edges))

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, node) indices within ``radius`` in each query's tree."""
        root_keys = self.nodes[: len(self.nodes) - len(self.edges)] & np.uint64(
            self.mask
        )
        query_keys = queries & np.uint64(self.mask)
        query_idx = np.flatnonzero(np.isin(query_keys, root_keys))
        stack = [(query_idx, np.searchsorted(root_keys, query_keys[query_idx]))]
        while stack:
            query_idx, node_idx = stack.pop()
            distance = np.bitwise_count(
                queries[query_idx] ^ self.nodes[node_idx]
            ).astype(np.int64)
            is_match = distance <= radius
            yield query_idx[is_match], node_idx[is_match]
            first_edge = node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            last_edge = node_idx * _NUM_DISTANCES + np.minimum(
                distance + radius, _NUM_DISTANCES - 1
            )
            edge_starts = np.searchsorted(self.edges, first_edge)
            child_counts = np.searchsorted(self.edges, last_edge, "right") - edge_starts
            query_idx = np.repeat(query_idx, child_counts)
            node_idx = len(root_keys) + spans(edge_starts, child_counts)
            for start in range(0, len(query_idx), _VISIT_BATCH_SIZE):
                stack.append(
                    (
                        query_idx[start : start + _VISIT_BATCH_SIZE],
                        node_idx[start : start + _VISIT_BATCH_SIZE],
                    )
                )
