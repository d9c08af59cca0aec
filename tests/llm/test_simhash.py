import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stillwatch.llm import plans
from stillwatch.llm.bk_trees import BkForest
from stillwatch.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
    shard_fingerprints,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)


def compute_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def group_near_duplicates(fingerprints, radius=3):
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= radius
    )
    return find_connected_components(fingerprints, pairs)


def compute_expected_rows(docs):
    doc_fingerprints = [
        (doc["doc_id"], compute_fingerprint(doc["text"])) for doc in docs
    ]
    components = group_near_duplicates(
        {fingerprint for _, fingerprint in doc_fingerprints}
    )
    for doc_id, fingerprint in doc_fingerprints:
        ids = [
            n
            for n, other in doc_fingerprints
            if other in components[fingerprint] and n is not None
        ]
        yield {
            "doc_id": doc_id,
            "fingerprint": fingerprint,
            "component_id": min(ids, default=None),
        }


def generate_clustered_fingerprints(seed, count):
    """Generate random walks of 1-5 bit flips per step, plus a dense cluster varying in 10 bits."""
    rng, values = random.Random(seed), [0, 2**64 - 1]
    while len(values) < count:
        start = rng.getrandbits(64) if rng.random() < 0.1 else values[-1]
        values.append(
            start ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return sorted(
        {*values, *(values[9] ^ rng.getrandbits(10) << 54 for _ in range(count // 2))}
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 9, 64])
@pytest.mark.parametrize("mask", [0, 0xF00000000000000F])
def test_bk_forest_search_matches_brute_force(radius, mask):
    stored = generate_clustered_fingerprints(0, 200)
    queries = stored[::2] + [value ^ 0x30 for value in stored[::3]]
    forest = BkForest.build(np.array(stored + stored[:5], np.uint64), mask)
    batches = forest.search(np.array(queries, np.uint64), radius)
    actual = [
        (queries[q], int(forest.nodes[n]))
        for query_ids, node_ids in batches
        for q, n in zip(query_ids, node_ids)
    ]
    same_tree_pairs = ((q, s) for q in queries for s in stored if not (q ^ s) & mask)
    assert sorted(actual) == sorted(
        (q, s) for q, s in same_tree_pairs if (q ^ s).bit_count() <= radius
    )


@pytest.mark.parametrize("count", [0, 10**8, 10**11])
def test_any_three_bit_flips_leave_a_masked_key_unchanged(count):
    masks = block_masks(3, count)
    rng = random.Random(0)
    assert count / 2 ** min(mask.bit_count() for mask in masks) < 100
    for _ in range(2000):
        flipped = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not mask & flipped for mask in masks)


def test_skewed_shards_preserve_connected_components(spark, either_join, request):
    values = generate_clustered_fingerprints(1, 500)
    table = pa.table({"fingerprint": np.array(values, np.uint64).view(np.int64)})
    edges = find_near_duplicate_edges(spark.createDataFrame(table), shard_size=16)
    assert ("SortMergeJoin" in get_physical_plan(edges)) == (
        "shuffled" in request.node.name
    )
    pairs = [(row["a"] % 2**64, row["b"] % 2**64) for row in collect_rows(edges)]
    assert find_connected_components(values, pairs) == group_near_duplicates(values)


def test_resharding_oversized_bucket_preserves_connected_components(spark):
    rng, (mask, *_) = random.Random(2), block_masks(3, 0)
    center = rng.getrandbits(64)
    varying_bits = rng.sample(
        [1 << bit for bit in range(64) if not mask >> bit & 1], 30
    )
    values = sorted(
        {center ^ sum(rng.sample(varying_bits, rng.randint(4, 7))) for _ in range(900)}
    )
    table = pa.table({"fingerprint": np.array(values, np.uint64).view(np.int64)})
    fingerprints = spark.createDataFrame(table)

    shards = collect_rows(
        shard_fingerprints(fingerprints, max_distance=3, shard_size=8)
    )
    assert max(shard["part"] for shard in shards) < 4
    assert len({(shard["mask"] % 2**64).bit_count() for shard in shards}) > 2
    pairs = [
        (r["a"] % 2**64, r["b"] % 2**64)
        for r in collect_rows(find_near_duplicate_edges(fingerprints, shard_size=8))
    ]
    expected = group_near_duplicates(values)
    assert 100 < len({min(group) for group in expected.values()}) < 800
    assert find_connected_components(values, pairs) == expected


def test_corpus_matches_brute_force(spark, corpus):
    expected = list(compute_expected_rows(read_table_rows(corpus, "documents")))
    expected_hex = [
        row | {"fingerprint": f"{row['fingerprint']:016x}"} for row in expected
    ]
    assert_same_rows(plans.near_duplicates(spark, corpus), expected_hex)


def make_edge_case_documents(spark):
    long_text = generate_text(0, 40_000)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, long_text, long_text.upper() + " more", "a b c d", "ONE"]
        )
    ]
    rows += [
        (3, "one"),
        (None, "one"),
        (None, "only this"),
        (4, "another text"),
        (-1, "a b c d"),
    ]
    return with_conflicting_columns(documents(spark, rows))


def test_edge_case_rows_match_brute_force(spark, no_broadcasts):
    docs = make_edge_case_documents(spark)
    actual = [
        r | {"fingerprint": r["fingerprint"] % 2**64}
        for r in collect_rows(find_near_duplicate_groups(docs))
    ]
    assert_same_rows(actual, list(compute_expected_rows(collect_rows(docs))))


def test_deduplication_keeps_one_row_per_group(spark):
    docs = make_edge_case_documents(spark)
    rows = collect_rows(docs)
    assert_same_rows(drop_near_duplicates(docs), [rows[0], *rows[3:10], *rows[15:]])


def test_empty_table(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []
