"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Searching every tree for every fingerprint would take quadratic time. Instead, the 64 bits are split
into blocks such that near-duplicate fingerprints must match on some of them. For each combination
of blocks, the matching fingerprints form one tree. Trees are grouped into shards of bounded size
and joined to the fingerprints that may have neighbours in them. The search is exact: no match is
missed and the number of matches is not capped.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.graph import connected_component_labels
from stillwatch.llm.batches import block_udf
from stillwatch.llm.bk_trees import BkForest
from stillwatch.llm.locators import ensure_parquet_source, locator, read_excluding_rows
from stillwatch.operators.components import with_component
from stillwatch.operators.joins import Lookup
from stillwatch.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 4096

_SEED = 42
_WORD_END_PATTERN = re.compile(rb"\s|\Z")
_SLICE_BYTES = 2**17
_SHINGLE_BATCH_SIZE = 2**15
_TARGET_TREE_SIZE = 64
_MAX_MASKS = 64
_MAX_PARTS = 4


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a 64-bit SimHash by bitwise majority vote over the XXH64 hashes of word shingles.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as a
    single shingle, and a text with no words returns 0.
    """
    shingles = map(
        b" ".join, chain.from_iterable(_iter_shingle_batches(text, shingle_words))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def _iter_shingle_batches(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield shingles one text slice at a time to bound memory usage."""
    words, start = [], 0
    while start < len(text):
        end = _WORD_END_PATTERN.search(text, start + _SLICE_BYTES).end()
        if new_words := text[start:end].lower().split():
            words = words[max(len(words) - shingle_words + 1, 0) :] + new_words
            yield zip(*(words[offset:] for offset in range(shingle_words)))
        start = end
    if 0 < len(words) < shingle_words:
        yield [words]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return the ``doc_id``, `simhash` ``fingerprint`` and ``component_id`` of each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and each
    connected component is labelled with its smallest id. Null and blank texts get fingerprint 0
    and are matched like any other. Duplicate rows are preserved. ``component_id`` is null only if
    every id in the component is null. Texts are read once, never truncated and never shuffled.
    """
    groups = _assign_duplicate_groups(
        docs.select(_dedup_sort_key(), "text"), shingle_words, max_distance, shard_size
    )
    return groups.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    Groups are defined as in `find_near_duplicate_groups`. Exactly one row per group is returned,
    unchanged, with ties broken by the lowest `locator`. Input that is not a plain scan of a Parquet
    directory is written to Parquet first.
    """
    source = ensure_parquet_source(docs)
    texts = docs.sparkSession.read.parquet(source).select(
        _dedup_sort_key(locator()), "text"
    )
    groups = _assign_duplicate_groups(texts, shingle_words, max_distance, shard_size)
    duplicates = groups.filter("identity != leader").select("identity.locator")
    return read_excluding_rows(source, duplicates).toDF(*docs.columns)


def block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match on one or more.

    Larger inputs get more and wider masks to keep the trees small. This does not affect which
    fingerprints are connected.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(f"the distance must be from 0 to 31, but is {max_distance}")
    blocks_per_mask = 1
    while (
        num_fingerprints
        > _TARGET_TREE_SIZE
        * 2 ** (64 * blocks_per_mask / (max_distance + blocks_per_mask))
        and math.comb(max_distance + blocks_per_mask + 1, max_distance) <= _MAX_MASKS
    ):
        blocks_per_mask += 1
    num_blocks = max_distance + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(num_blocks)
    ]
    return [sum(selected) for selected in combinations(blocks, blocks_per_mask)]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) that transitively connect fingerprints within ``max_distance``.

    The input must contain distinct ``fingerprint`` values. Each shard's trees are built on the
    executors, then broadcast if their measured size allows and shuffled to their queries otherwise.
    Each search emits at most one edge per fingerprint, regardless of its number of neighbours.
    """

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                BkForest.build(_to_uint64(members), mask.as_py() % 2**64)
                for mask, members in zip(batch["mask"], batch["members"])
            ]
            nodes = pa.array(
                [f.nodes.view(np.int64) for f in forests], pa.list_(pa.int64())
            )
            edges = pa.array([f.edges for f in forests], pa.list_(pa.int32()))
            shard_keys = batch.select(["shard", "mask", "part"])
            yield shard_keys.append_column("nodes", nodes).append_column("edges", edges)

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask, queries, nodes, edges in zip(*batch.columns):
                forest = BkForest(
                    mask.as_py() % 2**64, _to_uint64(nodes), edges.values.to_numpy()
                )
                yield _find_spanning_edges(forest, _to_uint64(queries), max_distance)

    shards = shard_fingerprints(fingerprints, max_distance, shard_size)
    schema = (
        "shard bigint, mask bigint, part bigint, nodes array<bigint>, edges array<int>"
    )
    trees = materialize(shards.mapInArrow(build_trees, schema))
    # Each part of a skewed shard searches itself and all earlier parts, in separate tasks.
    tree_key = F.struct("shard", "part").alias("tree")
    searches = trees.selectExpr(
        "shard",
        "part AS asker",
        "explode(sequence(0, part)) AS part",
        "nodes AS queries",
    )
    searches = searches.repartition("shard", "asker", "part").select(
        tree_key, "asker", "queries"
    )
    return (
        Lookup(
            trees.select(tree_key, "mask", "nodes", "edges"), "tree", narrow_facts=True
        )
        .join(searches)
        .select("mask", "queries", "nodes", "edges")
        .mapInArrow(search_trees, "a bigint, b bigint")
    )


def shard_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Partition distinct fingerprints into rows of ``shard``, ``mask``, ``part`` and ``members``.

    The mask keys the shard's trees. Any two fingerprints within ``max_distance`` share a shard
    whose mask they match on. Skewed shards are split into parts that must be searched pairwise, so
    a shard that would need more than `_MAX_PARTS` parts is repeatedly resharded with wider masks.
    """
    count = fingerprints.count()
    part_size = 2 * shard_size
    finalized_dfs = []
    masks = np.array(block_masks(max_distance, count), np.uint64).view(np.int64)
    pending = fingerprints.withColumns(
        {"shard": F.lit(0), "size": F.lit(count), "masks": F.lit(masks)}
    )
    wider_masks = F.when(
        F.col("size") > _MAX_PARTS * part_size, _extend_masks(max_distance)
    )
    while True:
        assignments = _split_shards(pending, shard_size)
        sizes = assignments.groupBy("shard", "mask").agg(F.count("*").alias("size"))
        skewed = sizes.filter(F.col("size") > part_size)
        skewed = materialize(skewed.select("shard", "size", wider_masks.alias("masks")))
        assignments = Lookup(skewed, "shard", narrow_facts=True).join(
            assignments, "left"
        )
        finalized_dfs.append(assignments.filter("masks IS NULL"))
        if skewed.filter("masks IS NOT NULL").isEmpty():
            break
        pending = materialize(assignments.filter("masks IS NOT NULL"))
    num_parts = F.coalesce(F.ceil(F.col("size") / part_size), F.lit(1))
    return (
        reduce(lambda acc, df: acc.union(df), finalized_dfs)
        .groupBy(
            "shard", "mask", F.pmod(F.hash("fingerprint"), num_parts).alias("part")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _split_shards(pending: DataFrame, shard_size: int) -> DataFrame:
    """Hash-partition each ``shard`` into new shards according to its ``size``, once per mask."""
    key = F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask")), "mask")
    shard = F.xxhash64("shard", "mask", F.pmod(key, F.ceil(F.col("size") / shard_size)))
    exploded = pending.withColumn("mask", F.explode("masks"))
    return exploded.select("fingerprint", "mask", shard.alias("shard"))


def _extend_masks(max_distance: int) -> Column:
    """Return an array of masks, each extending ``mask`` with one block of its unset bits.

    Near-duplicate fingerprints match on at least one of these blocks. Returns null if the blocks
    would be too narrow to save more comparisons than the extra masks add.
    """
    num_blocks = max_distance + 1
    unset_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit("mask", bit) == 0
    )

    def set_bit(mask: Column, bit: Column) -> Column:
        return mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
        )

    def add_block(block: Column) -> Column:
        return F.aggregate(
            F.filter(unset_bits, lambda _, i: i % num_blocks == block), "mask", set_bit
        )

    extended_masks = F.transform(F.sequence(F.lit(0), F.lit(max_distance)), add_block)
    return F.when(
        F.size(unset_bits) > num_blocks * math.log2(num_blocks), extended_masks
    )


def _to_uint64(fingerprints: pa.ListScalar) -> np.ndarray:
    return fingerprints.values.to_numpy().view(np.uint64)


def _find_spanning_edges(
    forest: BkForest, queries: np.ndarray, radius: int
) -> pa.RecordBatch:
    vertices, vertex_ids = np.unique(
        np.concatenate([queries, forest.nodes]), return_inverse=True
    )
    roots = np.arange(len(vertices))
    for query_idx, node_idx in forest.search(queries, radius):
        left = roots[vertex_ids[query_idx]]
        right = roots[vertex_ids[len(queries) + node_idx]]
        if (disjoint := left != right).any():
            roots = connected_component_labels(
                len(vertices), left[disjoint], right[disjoint]
            )[roots]
    vertices = vertices.view(np.int64)
    is_non_root = vertices[roots] != vertices
    return pa.record_batch(
        {"a": vertices[is_non_root], "b": vertices[roots[is_non_root]]}
    )


def _dedup_sort_key(*tie_breakers: Column) -> Column:
    """Build the sort key that ranks rows within a duplicate group, with null ids last."""
    is_null_id = F.col("doc_id").isNull().alias("unnamed")
    return F.struct(is_null_id, "doc_id", *tie_breakers).alias("identity")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Add each row's ``fingerprint`` and ``leader``, the ``identity`` of its canonical row."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes = (
            simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.fromiter(hashes, np.uint64).view(np.int64))

    fingerprint_col = block_udf(compute_fingerprints, "bigint")("text").alias(
        "fingerprint"
    )
    hashed_docs = materialize(docs.select("identity", fingerprint_col))
    agg_exprs = F.min("identity").alias("first"), F.count("*").alias("rows")
    fingerprints = materialize(hashed_docs.groupBy("fingerprint").agg(*agg_exprs))
    # Materialize so that edge search and contraction run in sequence, one Python worker per core.
    edges = materialize(
        find_near_duplicate_edges(fingerprints, max_distance, shard_size)
    )
    nodes = materialize(
        with_component(fingerprints.withColumnRenamed("fingerprint", "node"), edges)
    )
    leaders = materialize(
        nodes.groupBy("component")
        .agg(F.min("first").alias("leader"), F.sum("rows").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    leader_mapping = Lookup(leaders, "component", narrow_facts=True).join(nodes)
    leader_mapping = materialize(
        leader_mapping.selectExpr("node AS fingerprint", "leader")
    )
    return (
        Lookup(leader_mapping, "fingerprint", narrow_facts=True)
        .join(hashed_docs.select("*", "identity.doc_id"), "left")
        .withColumn("leader", F.coalesce("leader", "identity"))
    )
