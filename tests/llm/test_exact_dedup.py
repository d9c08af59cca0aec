import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stillwatch.llm import plans
from stillwatch.llm.exact_dedup import (
    DOCUMENTS_SCHEMA,
    ExactDeduplication,
    drop_exact_duplicates,
)
from stillwatch.runtime import materialize, session_settings
from stillwatch.sources.watching import BATCH_BYTES_SETTING
from tests.llm.texts import documents, generate_text, with_conflicting_columns
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
)


def add_file(directory, name, rows):
    directory.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, DOCUMENTS_SCHEMA), directory / f"{name}.parquet"
    )


def resume_and_get_groups(spark, tmp_path, **options):
    dedup = ExactDeduplication(
        spark, str(tmp_path / "in box"), str(tmp_path / "out"), **options
    )
    dedup.job.catch_up()
    return {
        row["doc_id"]: (row["keep_id"], row["group_size"])
        for row in collect_rows(dedup.groups())
    }


def test_corpus_matches_sql(spark, corpus):
    assert_matches_sql(
        plans.exact_duplicates(spark, corpus), plans.EXACT_DUPLICATES_SQL, corpus
    )


def test_edge_case_texts_and_skewed_group_match_sql(spark, tmp_path, no_broadcasts):
    long_text = generate_text(0, 300_000)
    texts = [
        None,
        "",
        " ",
        "\n\t",
        "a b",
        "a\x0b\x0c\r b",
        " a b",
        "A b",
        "a b",
        "a\x1cb",
    ]
    texts += [
        long_text,
        long_text.replace("\n", "  "),
        long_text + ".",
        *["common"] * 3000,
    ]
    add_file(tmp_path, "documents", [(-n, text) for n, text in enumerate(texts)])
    groups = plans.exact_duplicates(spark, str(tmp_path))
    assert_matches_sql(groups, plans.EXACT_DUPLICATES_SQL, tmp_path)


def test_state_survives_restarts_and_stores_no_text(spark, tmp_path):
    add_file(tmp_path / "in box", "first", [(5, "old news"), (6, "other")])
    assert resume_and_get_groups(spark, tmp_path) == {5: (5, 1), 6: (6, 1)}
    add_file(
        tmp_path / "in box",
        "backfill",
        [(9, "old\nnews"), (1, "old  news"), (7, "fresh")],
    )
    os.utime(tmp_path / "in box" / "backfill.parquet", (10**9, 10**9))
    assert resume_and_get_groups(spark, tmp_path) == {
        1: (1, 3),
        5: (1, 3),
        9: (1, 3),
        6: (6, 1),
        7: (7, 1),
    }

    duplicates = spark.read.parquet(f"{tmp_path}/out/verdicts").filter(
        "first IS NOT NULL"
    )
    assert {(row.doc_id, row.first.doc_id) for row in duplicates.collect()} == {
        (1, 5),
        (9, 5),
    }
    state = spark.read.format("statestore").load(f"{tmp_path}/out/checkpoints/verdicts")
    assert "text" not in state.schema.simpleString()


def test_backlog_is_ordered_by_batch_id_not_timestamp(spark, tmp_path):
    for age, doc_id in enumerate([3, 8]):
        add_file(tmp_path / "in box", doc_id, [(doc_id, "same")])
        os.utime(tmp_path / "in box" / f"{doc_id}.parquet", (10**9 - age, 10**9 - age))
    with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert resume_and_get_groups(spark, tmp_path) == {3: (3, 2), 8: (3, 2)}
    state = spark.read.format("statestore").load(f"{tmp_path}/out/checkpoints/verdicts")
    first_seen, seen_count = state.first().value
    assert (first_seen.batch, first_seen.doc_id, seen_count) == (0, 8, 2)


def test_hash_collisions_are_not_treated_as_duplicates(spark, tmp_path):
    def weak_digest(text):
        return F.hex(F.length(text))

    add_file(
        tmp_path / "in box", "first", [(2, "aaa"), (3, "bbb"), (4, "aaa"), (8, "long")]
    )
    resume_and_get_groups(spark, tmp_path, hex_digest=weak_digest)
    add_file(tmp_path / "in box", "second", [(1, "bbb"), (5, "ccc"), (9, "lung")])
    actual = resume_and_get_groups(spark, tmp_path, hex_digest=weak_digest)
    assert actual == {
        1: (1, 2),
        3: (1, 2),
        2: (2, 2),
        4: (2, 2),
        5: (5, 1),
        8: (8, 1),
        9: (9, 1),
    }


def test_hash_match_fails_when_original_document_is_missing(spark, tmp_path):
    add_file(tmp_path / "in box", "first", [(1, "old news")])
    resume_and_get_groups(spark, tmp_path)
    add_file(tmp_path / "in box", "first", [])
    add_file(tmp_path / "in box", "second", [(2, "old news")])
    with pytest.raises(StreamingQueryException, match="have changed or are gone"):
        resume_and_get_groups(spark, tmp_path)


def test_keeps_one_row_per_distinct_text(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (None, "a  b"),
        (None, "c"),
        (None, "c"),
        (2, "d"),
        (7, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "_metadata", F.lit(1)
    )
    assert_same_rows(
        drop_exact_duplicates(docs), [collect_rows(docs)[n] for n in (0, 3, 5, 6)]
    )


def test_reads_materialized_table_in_place_and_respects_filters(spark):
    materialized = materialize(documents(spark, ["a", "a", "a"]))
    deduplicated = drop_exact_duplicates(materialized)
    assert set(materialized.inputFiles()) <= set(deduplicated.inputFiles())
    assert [row["doc_id"] for row in collect_rows(deduplicated)] == [0]
    deduplicated = drop_exact_duplicates(materialized.filter("doc_id > 0"))
    assert [row["doc_id"] for row in collect_rows(deduplicated)] == [1]


def test_empty_table(spark):
    assert collect_rows(drop_exact_duplicates(documents(spark, []))) == []
