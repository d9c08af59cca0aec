"""Pack tokenised documents into training sequences with shortest-pack-first histogram packing.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Planning
uses only a histogram of piece lengths, so its cost depends on the sequence length rather than the
corpus size.
"""

from __future__ import annotations

import heapq
import struct
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.columns import byte_slices
from stillwatch.llm.bpe import ID_BYTES, token_count
from stillwatch.llm.positions import with_global_position
from stillwatch.operators.joins import Lookup
from stillwatch.runtime import materialize

MAX_SEQUENCE_TOKENS = 1024


class PackingPattern(NamedTuple):
    """A layout shared by ``packs`` sequences, given as ``runs`` of (piece length, piece count)."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    packs: int


class _SlotRange(NamedTuple):
    """The slot assignment for equal-length pieces with positions in [``first``, ``end``)."""

    length: int
    first: int
    end: int
    per_pack: int
    first_sequence: int
    first_offset: int


def split_into_pieces(
    encoded_df: DataFrame, max_tokens: int = MAX_SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """Append ``end_id`` to each document's ``ids`` and split them every ``max_tokens`` tokens.

    Each piece has ``doc_id``, its ``start`` in the document, ``length``, ``doc_tokens`` and ``ids``.
    Null or empty ids yield one piece containing ``end_id``. Duplicate rows are split separately.
    """
    terminated_ids = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(struct.pack("<I", end_id))
    )
    piece_bytes = max_tokens * ID_BYTES
    slices = byte_slices(
        "closed", f"sequence(0, length(bytes) - 1, {piece_bytes})", piece_bytes
    )
    return (
        encoded_df.select("doc_id", terminated_ids.alias("closed"))
        .withColumn("doc_tokens", token_count("closed"))
        .select("doc_id", "doc_tokens", F.posexplode(slices).alias("number", "ids"))
        .select(
            "doc_id",
            (F.col("number").cast("bigint") * max_tokens).alias("start"),
            token_count("ids").alias("length"),
            "doc_tokens",
            "ids",
        )
    )


def pack_pieces(
    pieces_df: DataFrame, max_tokens: int = MAX_SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both 0-based and without gaps.

    Pieces of the same ``length`` fill that length's slots in (``doc_id``, ``start``) order, null
    ids first; ties get adjacent slots. Other columns are passed through. Raises ``ValueError`` if
    a length is null or outside the range 1 to ``max_tokens``.
    """
    pieces_df = materialize(pieces_df.drop("sequence_id", "offset"))
    histogram = dict(pieces_df.groupBy("length").count().collect())
    if not all(length and 0 < length <= max_tokens for length in histogram):
        raise ValueError(f"pieces must have 1 to {max_tokens} tokens")
    slots = [
        row._asdict()
        for row in _iter_slot_ranges(plan_packs(histogram, max_tokens), histogram)
    ]
    schema = pa.schema([(name, pa.int64()) for name in _SlotRange._fields])
    slots_df = pieces_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(slots, schema)
    )

    keyed_df = pieces_df.select("length", F.struct("*").alias("piece"))
    ranked_df = with_global_position(keyed_df, "length", "piece.doc_id", "piece.start")
    return (
        Lookup(slots_df, "length")
        .join(ranked_df)
        .filter("position >= first AND position < end")
        .selectExpr(
            "piece.*",
            "first_sequence + (position - first) div per_pack AS sequence_id",
            "first_offset + (position - first) % per_pack * length AS offset",
        )
    )


def plan_packs(histogram: Mapping[int, int], max_tokens: int) -> list[PackingPattern]:
    """Assign pieces, longest first, to the shortest packs and create new packs for the remainder.

    Each length splits at most one pattern or creates two, so it adds at most two patterns.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].tokens + length <= max_tokens:
            shortest = heapq.heappop(patterns)
            assigned = min(remaining, shortest.packs)
            if assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - assigned)
                )
            runs = dict(shortest.runs)
            runs[length] = runs.get(length, 0) + 1
            heapq.heappush(
                patterns,
                PackingPattern(shortest.tokens + length, (*runs.items(),), assigned),
            )
            remaining -= assigned
        while remaining:
            per_pack = min(remaining, max_tokens // length)
            num_packs, remaining = divmod(remaining, per_pack)
            heapq.heappush(
                patterns,
                PackingPattern(length * per_pack, ((length, per_pack),), num_packs),
            )
    return sorted(patterns, reverse=True)


def _iter_slot_ranges(
    patterns: list[PackingPattern], histogram: Mapping[int, int]
) -> Iterator[_SlotRange]:
    next_position, position = {}, 0
    for length, count in sorted(histogram.items()):
        next_position[length] = position
        position += count
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, per_pack in pattern.runs:
            first_position = next_position[length]
            next_position[length] += per_pack * pattern.packs
            yield _SlotRange(
                length,
                first_position,
                next_position[length],
                per_pack,
                sequence_id,
                offset,
            )
            offset += length * per_pack
        sequence_id += pattern.packs


def padded_length(n_tokens: Column, max_tokens: int = MAX_SEQUENCE_TOKENS) -> Column:
    """Return the padded length: ``n_tokens`` if it is a power of two, otherwise ``max_tokens``."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(max_tokens)


def assemble_sequences(
    packed_df: DataFrame, max_tokens: int = MAX_SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, piece ``offsets`` and padded ``ids``."""
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_count = padded_length(F.col("n_tokens"), max_tokens) - F.col("n_tokens")
    padding = F.unhex(
        F.repeat(F.lit(struct.pack("<I", pad_id).hex()), pad_count.cast("int"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences_df.select(
        "sequence_id", "n_tokens", offsets, F.concat(ids, padding).alias("ids")
    )
