import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stillwatch.llm import plans
from stillwatch.llm.boosting import BoostingParams, fit_boosted_trees
from stillwatch.llm.quality_classifier import (
    classify_quality,
    extract_quality_features,
    train_quality_model,
)
from stillwatch.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows, read_table_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def scores(spark, corpus):
    return collect_rows(plans.quality_scores(spark, corpus))


def test_held_out_accuracy(scores, corpus):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(corpus, "labels")
    }
    assert len(scores) == len(read_table_rows(corpus, "documents"))
    assert all(row["held_out"] == held_out(row["doc_id"]) for row in scores)
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in scores)
    for label in (0, 1):
        class_rows = [
            row
            for row in scores
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in class_rows]) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, corpus, scores, tmp_path):
    labels = read_table_rows(corpus, "labels")
    flipped = [
        row | {"quality": row["quality"] ^ held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    texts = pq.read_table(f"{corpus}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert_same_rows(plans.quality_scores(spark, str(tmp_path)), scores)


def test_vectorized_prediction_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    forest = fit_boosted_trees(
        features[:2000], labels[:2000].astype(int), BoostingParams(trees=30)
    )
    assert np.mean((forest.probability(features[2000:]) > 0.5) == labels[2000:]) > 0.96

    def traverse(tree, row, node=0):
        if node >= 15:
            return forest.leaf[tree, node - 15]
        goes_right = row[forest.feature[tree, node]] > forest.threshold[tree, node]
        return traverse(tree, row, 2 * node + 1 + goes_right)

    margins = np.array(
        [
            forest.prior + sum(traverse(t, row) for t in range(30))
            for row in features[:50]
        ]
    )
    assert forest.probability(features[:50]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_statistics_match_brute_force_regardless_of_batching():
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        "go go go GO\nup\nup",
        generate_text(0, 500),
    ]
    batch_stats = compute_text_statistics(pa.array(["skipped", *texts])[1:])
    for text, row in zip(texts, batch_stats):
        assert (compute_text_statistics(pa.array([text]))[0] == row).all()
        actual, words = dict(zip(STATISTICS, row)), text.encode().split()
        expected = {
            "distinct_words": len(set(words)),
            "top_word": max(Counter(words).values(), default=0),
            "doubled_words": sum(a == b for a, b in zip(words, words[1:])),
            "distinct_triples": len(set(zip(words, words[1:], words[2:]))),
            "word_length": sum(map(len, words)),
        }
        assert actual["words"] == len(words)
        assert {name: round(actual[name] * len(words)) for name in expected} == expected


def test_edge_case_rows(spark):
    good = [generate_text(n, 80) for n in range(20)]
    bad = [f"buy{n} " * 80 for n in range(20)]
    rows = [
        *enumerate([*good, *bad, *EDGE_CASE_TEXTS, "buy " * 500_000]),
        (0, good[0]),
        (None, good[0]),
    ]
    labels = [(n, int(n < 20)) for n in range(40)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
        (41, 7),
    ]
    docs = documents(spark, rows)
    labels = create_df(spark, labels, LABELS_SCHEMA)
    actual = collect_rows(
        classify_quality(
            with_conflicting_columns(docs), with_conflicting_columns(labels)
        )
    )
    score_by_id = {row["doc_id"]: row["score"] for row in actual}
    assert len(actual) == len(rows) and all(
        0 <= value <= 1 for value in score_by_id.values()
    )
    assert score_by_id[0] == score_by_id[None] > 0.9 > 0.1 > score_by_id[20]
    assert score_by_id[40] == score_by_id[41]


def test_training_set_size_is_capped(spark):
    features = extract_quality_features(
        documents(spark, [generate_text(n, 20) for n in range(30)])
    )
    labels = create_df(spark, [(n, 1) for n in range(30)], LABELS_SCHEMA)
    assert train_quality_model(features, labels, 9).prior == pytest.approx(np.log(10))


def test_empty_labels_and_documents(spark):
    empty_labels = create_df(spark, [], LABELS_SCHEMA)
    assert collect_rows(classify_quality(documents(spark, []), empty_labels)) == []
    assert collect_rows(classify_quality(documents(spark, ["a"]), empty_labels)) == [
        {"doc_id": 0, "score": 0.5}
    ]
