"""Connected components of an edge list that fits in a single task's memory."""

from __future__ import annotations

import numpy as np


def connected_component_labels(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex with the lowest vertex index in its connected component."""
    labels = np.arange(num_vertices)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels
