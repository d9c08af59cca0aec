import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stillwatch.llm import bpe, plans
from stillwatch.llm.backtracking import BacktrackingEncoder
from stillwatch.llm.vocabulary import load_vocabulary
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)

FRAGMENTS = [*" \n\t'  　\x85\x1c.,!aAé漢19🙂࢏Ᲊ", "  ", "'s", "'ll", "the"]
FRAGMENTS += ["<|endoftext|>", "<|", "endoftext", "|>"]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def encode_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[bpe.backtracking_encoder, bpe.compiled_encoder])
def encoder(request, vocabulary):
    return request.param(vocabulary)


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_token_ids_match_tokenizers_library(encoder, tokenizer, texts):
    expected = [packed(encode_ids(tokenizer, text)) for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("seed", range(30))
def test_backtracking_matches_naive_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    tokens = [bytes([n]) for n in range(256)]
    merges = []
    mergeable_ids = [97, 98]
    while len(merges) < 25:
        left, right = rng.choices(mergeable_ids, k=2)
        if (
            len(new_token := tokens[left] + tokens[right]) < 7
            and new_token not in tokens
        ):
            merges.append((left, right, len(tokens)))
            mergeable_ids.append(len(tokens))
            tokens.append(new_token)
    encoder = BacktrackingEncoder(tokens, np.array(merges))
    pair_to_id = {m[:2]: m[2] for m in merges}
    for _ in range(100):
        pretoken = "".join(rng.choices("ab", k=rng.randint(0, 30)))
        ids = list(pretoken.encode())
        while candidates := [
            (pair_to_id[pair], pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in pair_to_id
        ]:
            merged_id, pos = min(candidates)
            ids[pos : pos + 2] = [merged_id]
        assert encoder.encode(pretoken) == ids


def test_encodes_very_long_pretoken_in_linear_time(vocabulary, tokenizer):
    texts = [
        "a" * 300_001,
        "".join(random.Random(0).choices("etaoin", k=300_000)),
        " " * 100_000,
    ]
    encoder = bpe.backtracking_encoder(vocabulary)
    start = time.process_time()
    actual = encoder.encode(pa.array(texts)).to_pylist()
    assert time.process_time() - start < 20
    assert actual == [packed(encode_ids(tokenizer, text)) for text in texts]


def test_corpus_round_trip(spark, corpus, tokenizer):
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids := encode_ids(tokenizer, doc["text"])),
            "ids_sha256": hashlib.sha256(packed(ids)).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
        for doc in read_table_rows(corpus, "documents")
    ]
    assert_same_rows(plans.token_round_trip(spark, corpus), expected)


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary, tokenizer):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a <|endoftext|> b", generate_text(0, 400_000)]),
        (3, "one"),
        (None, "x"),
    ]
    encoded = bpe.encode_documents(
        with_conflicting_columns(documents(spark, rows)), vocabulary
    )
    expected = [
        {
            "doc_id": doc_id,
            "ids": packed(encode_ids(tokenizer, text)),
            "text": text or "",
        }
        for doc_id, text in rows
    ]
    decoded = bpe.decode_documents(encoded, vocabulary)
    assert "Exchange" not in get_physical_plan(decoded)
    assert collect_rows(decoded) == expected


def test_decodes_arbitrary_token_ids(spark, vocabulary, tokenizer):
    id_lists = [
        [],
        [50256, 0],
        [64, 2**31, 65],
        encode_ids(tokenizer, "🙂漢")[1:-1],
        list(range(90, 260)),
    ]
    encoded = create_df(
        spark, [(packed(ids),) for ids in id_lists] + [(None,)], "ids binary"
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + [""]
    assert [
        row["text"] for row in collect_rows(bpe.decode_documents(encoded, vocabulary))
    ] == expected


def test_empty_table(spark, vocabulary):
    encoded = bpe.encode_documents(documents(spark, []), vocabulary)
    assert collect_rows(bpe.decode_documents(encoded, vocabulary)) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
