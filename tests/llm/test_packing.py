import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stillwatch.llm import plans
from stillwatch.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_packs,
)
from stillwatch.llm.positions import with_global_position
from stillwatch.runtime import session_settings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows, read_table_rows


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == end_offsets[piece["sequence_id"]]
        end_offsets[piece["sequence_id"]] += piece["length"]
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


def assert_packed(pieces, docs, tokenizer):
    expected = Counter()
    for doc in docs:
        ids = np.array(tokenizer.encode(doc["text"] or "").ids + [0], "<u4")
        for start in range(0, len(ids), 1024):
            chunk = ids[start : start + 1024]
            expected[doc["doc_id"], start, len(chunk), zlib.crc32(chunk), len(ids)] += 1
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected
    assert max(sequence_lengths(pieces)) <= 1024


@given(st.lists(st.integers(1, 24), max_size=80))
def test_histogram_packing_matches_worst_fit_decreasing(lengths):
    packs = []
    for length in sorted(lengths, reverse=True):
        if packs and min(packs) + length <= 24:
            packs[packs.index(min(packs))] += length
        else:
            packs.append(length)
    patterns = plan_packs(Counter(lengths), 24)
    assert sorted(p.tokens for p in patterns for _ in range(p.packs)) == sorted(packs)
    placed = [
        length
        for p in patterns
        for length, count in p.runs
        for _ in range(count * p.packs)
    ]
    assert sorted(placed) == sorted(lengths)
    assert len(patterns) <= 2 * len(set(lengths))


def test_pattern_count_is_bounded_for_large_corpus():
    assert (
        len(plan_packs({length: 10**12 // length for length in range(1, 1025)}, 1024))
        <= 2048
    )


def test_corpus_is_packed_with_little_padding(spark, corpus, tokenizer):
    pieces = collect_rows(plans.packed_pieces(spark, corpus))
    assert_packed(pieces, read_table_rows(corpus, "documents"), tokenizer)
    assert np.mean(sequence_lengths(pieces)) > 0.98 * 1024


def test_edge_case_rows(spark, vocabulary, tokenizer):
    boundary_texts = ["a" + " a" * (tokens - 1) for tokens in (1022, 1023, 1024)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, generate_text(0, 200_000)]),
        (3, "one"),
        (None, "x"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_packed(
        collect_rows(plans.packing_report(docs, vocabulary)),
        collect_rows(docs),
        tokenizer,
    )


def test_skewed_piece_lengths(spark, either_join):
    pieces = spark.range(6000).selectExpr(
        "id AS doc_id", "0L AS start", "if(id % 9 = 0, 3, 5) AS length"
    )
    packed = collect_rows(
        pack_pieces(
            with_conflicting_columns(pieces).withColumn("offset", F.lit("old")), 16
        )
    )
    assert len(packed) == 6000 and {row["position"] for row in packed} == {"extra"}
    assert max(sequence_lengths(packed)) <= 16


def test_skewed_key_is_ranked_across_multiple_partitions(spark):
    df = spark.range(5000).selectExpr("int(id >= 10) AS length", "id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked = with_global_position(df, "length", "id")
    assert len(ranked.inputFiles()) == 8
    assert ranked.filter("position = id").count() == 5000


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    ids = [list(range(1, 13)), [21, 22, 23]]
    rows = [
        (n, np.array(token_ids, "<u4").tobytes()) for n, token_ids in enumerate(ids)
    ]
    pieces = pack_pieces(
        split_into_pieces(create_df(spark, rows, "doc_id bigint, ids binary"), 8), 8
    )
    sequences = collect_rows(assemble_sequences(pieces, 8, pad_id=99))
    actual = [np.frombuffer(row["ids"], "<u4").tolist() for row in sequences]
    assert sorted(actual) == [
        ids[0][:8],
        [9, 10, 11, 12, 0, 99, 99, 99],
        [21, 22, 23, 0],
    ]


def test_empty_table_and_invalid_piece_length(spark, vocabulary):
    assert collect_rows(plans.packing_report(documents(spark, []), vocabulary)) == []
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 9 AS length"), 8)
