"""Find document parts, such as lines or subtrees, shared by many documents on the same host."""

from __future__ import annotations

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.operators.joins import Lookup
from stillwatch.runtime import materialize


def find_recurring_parts(
    docs_df: DataFrame,
    min_documents: int,
    min_share: float,
    sufficient_documents: float = inf,
) -> DataFrame:
    """Return the recurring ``part`` hashes per ``host``, with ``documents`` count and ``share``.

    A part must appear in at least ``min_documents``, and in either ``min_share`` of its host's
    documents or ``sufficient_documents``. Each input row has a ``host``, an array of ``parts`` and
    a ``content`` hash. Rows with the same content count as one document, so duplicates of an
    article do not cause it to be classified as boilerplate.

    Counting is partitioned by host, part and content with partial aggregation, so neither a large
    host nor a common part causes skew. The output for a host grows with its size, so join it with
    `salted_join_parts` rather than collecting it into a single row.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, but is {min_share}")
    # Append a null sentinel part to every document; its count is the host's document total.
    part = F.explode(
        F.array_append(F.array_distinct("parts"), F.lit(None).cast("bigint"))
    )
    counts_df = materialize(
        docs_df.select("host", "content", part.alias("part"))
        .groupBy("host", "part")
        .agg(F.count_distinct("content").alias("documents"))
        .filter(F.col("documents") >= min_documents)
    )
    host_totals_df = counts_df.filter("part IS NULL").selectExpr(
        "host", "documents AS host_documents"
    )
    return (
        Lookup(host_totals_df, "host", narrow_facts=True)
        .join(counts_df.filter("part IS NOT NULL"))
        .selectExpr("host", "part", "documents", "documents / host_documents AS share")
        .filter(
            (F.col("share") >= min_share) | (F.col("documents") >= sufficient_documents)
        )
    )


def salted_join_parts(parts_df: DataFrame, recurring_df: DataFrame) -> DataFrame:
    """Inner join on ``host`` and ``part``, salting hot keys to avoid skew."""

    def with_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn("host_part", F.struct("host", "part")).drop("host", "part")

    joined_df = Lookup(
        with_join_key(recurring_df), "host_part", narrow_facts=True
    ).join(with_join_key(parts_df))
    return joined_df.select("host_part.*", "*").drop("host_part")
