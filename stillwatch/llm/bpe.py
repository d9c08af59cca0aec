"""Encode and decode text columns with a byte-level BPE vocabulary.

A text's token ids are packed into one binary value of little-endian unsigned 32-bit integers.
Training data loaders memory-map this format, and Spark can slice, concatenate and hash it without
unpacking it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.llm.backtracking import BacktrackingEncoder
from stillwatch.llm.batches import (
    from_byte_buffers,
    block_udf,
    to_byte_buffers,
    cache_per_worker,
    spans,
)
from stillwatch.llm.vocabulary import TextEncoder, Vocabulary

ID_BYTES = 4


def backtracking_encoder(vocabulary: Vocabulary) -> TextEncoder:
    bpe = BacktrackingEncoder(vocabulary.tokens, vocabulary.merges)
    return TextEncoder(vocabulary.specials, bpe.encode, cached_words=2**19)


def compiled_encoder(vocabulary: Vocabulary) -> TextEncoder:
    """Build a ``tiktoken`` encoder that matches `backtracking_encoder` and is twice as fast.

    Token ids must increase with merge rank.
    """
    import tiktoken

    if (np.diff(vocabulary.merges[:, 2]) <= 0).any():
        raise ValueError(
            "the ids of this vocabulary do not follow the order of its merges"
        )
    special_ids = set(vocabulary.specials.values())
    ranks = {
        token: i
        for i, token in enumerate(vocabulary.tokens)
        if token and i not in special_ids
    }
    bpe = tiktoken.Encoding(
        "pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    return TextEncoder(vocabulary.specials, bpe.encode_ordinary, cached_words=2**17)


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    encoder_factory: Callable[[Vocabulary], TextEncoder] = backtracking_encoder,
) -> DataFrame:
    """Tokenize each row's full ``text`` without a shuffle, returning ``doc_id`` and ``ids``.

    The ids match those of the ``tokenizers`` library. No special tokens are added, but any that
    appear literally in the text are encoded as their ids. Null or empty text yields no ids, and
    duplicate rows are preserved.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession,
        lambda *fields: encoder_factory(Vocabulary(*fields)),
        *vocabulary,
    )

    def encode(texts: pa.Array) -> pa.Array:
        return get_encoder().encode(texts)

    return docs.select("doc_id", block_udf(encode, "binary")("text").alias("ids"))


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into the ``text`` column, including special tokens.

    Null ids decode to an empty string and unknown ids are skipped. Invalid UTF-8, which can occur
    at the boundaries of a split or truncated document, is replaced with U+FFFD.
    """
    get_decoder = cache_per_worker(
        encoded_df.sparkSession, OffsetTable, vocabulary.tokens
    )

    def decode(ids: pa.Array) -> pa.Array:
        return get_decoder().decode(ids)

    return encoded_df.withColumn("text", block_udf(decode, "string", size=2**18)("ids"))


def token_count(ids: Column | str) -> Column:
    return (F.octet_length(ids) / ID_BYTES).cast("bigint")


class OffsetTable:
    """A contiguous buffer of all token bytes, with the offset and length of each token."""

    def __init__(self, tokens: list[bytes]):
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._lengths = np.array([*map(len, tokens), 0])
        self._starts = np.cumsum(self._lengths) - self._lengths

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(packed_ids)
        if (offsets % ID_BYTES).any():
            raise ValueError(f"ids must have {ID_BYTES} bytes each")
        ids = np.minimum(data.view("<u4"), len(self._lengths) - 1)
        lengths = self._lengths.take(ids)
        decoded_bytes = self._bytes.take(spans(self._starts.take(ids), lengths))
        texts = from_byte_buffers(
            decoded_bytes,
            np.concatenate([[0], np.cumsum(lengths)])[offsets // ID_BYTES],
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )
