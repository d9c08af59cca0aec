"""Compute connected components of large graphs by repeated partition-local contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.columns import rebatch
from stillwatch.functions.graph import connected_component_labels
from stillwatch.operators.joins import Lookup
from stillwatch.runtime import materialize

EDGES_PER_CHUNK = 1_000_000


def with_node_id(rows: DataFrame) -> DataFrame:
    """Add a unique ``node`` ID, materializing the result so that the IDs stay stable."""
    return materialize(rows.withColumn("node", F.monotonically_increasing_id()))


def with_component(
    nodes: DataFrame, edges: DataFrame, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Add ``component``, the ID of each node's connected component.

    ``edges`` holds node IDs in columns ``a`` and ``b``. Each task contracts every component in a
    bounded chunk of edges to a single root. Nodes that appear in multiple chunks connect those
    roots in a much smaller graph, which is processed recursively. A long path therefore takes a
    few passes instead of one per edge, and even fewer if related edges share a partition.
    """
    labelled = nodes.join(
        _compute_components(edges, chunk_links, seed=0), "node", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _compute_components(edges: DataFrame, chunk_links: int, seed: int) -> DataFrame:
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, chunk_links):
            yield _find_local_roots(chunk, seed)

    local_roots = edges.select("a", "b").mapInArrow(
        find_roots, "node bigint, root bigint"
    )
    roots = materialize(
        local_roots.groupBy("node").agg(F.collect_set("root").alias("roots"))
    )
    labels = roots.selectExpr("node", "array_min(roots) AS component")
    root_edges = roots.selectExpr(
        "array_min(roots) AS a", "explode(roots) AS b"
    ).filter("a != b")
    num_chunks = math.ceil(root_edges.count() / chunk_links)
    if not num_chunks:
        return labels
    root_labels = _compute_components(
        root_edges.distinct().repartition(num_chunks, "b"), chunk_links, seed + 1
    )
    label_lookup = Lookup(
        root_labels.selectExpr("node AS component", "component AS merged"), "component"
    )
    relabelled = label_lookup.join(labels, "left")
    relabelled = relabelled.selectExpr(
        "node", "coalesce(merged, component) AS component"
    )
    return materialize(relabelled) if seed else relabelled


def _find_local_roots(edges: pa.Table, seed: int) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    # Choose roots in a pseudorandom order shared by all tasks. Otherwise, a path with sequential
    # node IDs would shrink by only one node per pass.
    hashed_ids = endpoints * (np.random.default_rng(seed).integers(2**62) * 2 + 1)
    _, first_indices, local_ids = np.unique(
        hashed_ids, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = nodes[connected_component_labels(len(nodes), *np.split(local_ids, 2))]
    return pa.record_batch({"node": nodes, "root": roots})
