"""Deterministic, size-bounded sampling of training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.operators.joins import Lookup


def sample_doc_ids(
    df: DataFrame, sample_size: int, stratum_col: str | None = None
) -> DataFrame:
    """Sample at most ``sample_size`` distinct ``doc_id`` values, roughly balanced across strata.

    Sampling is based on a hash of the id, so it is independent of row order. Taking the rows with
    the lowest ``priority`` gives a smaller sample with the same properties. The result has a
    broadcast hint.
    """
    if stratum_col:
        df = df.select("doc_id", stratum_col).dropna()
        with_counts = Lookup(
            df.groupBy(stratum_col).count(), stratum_col, narrow_facts=True
        ).join(df)
    else:
        df = df.select("doc_id").dropna()
        with_counts = df.withColumn("count", F.lit(df.count()))
    # The priority estimates a row's rank within its stratum, so each task can filter out rows that
    # will not be selected instead of shuffling its local top N.
    priority = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("count")
    candidates = with_counts.select("doc_id", priority.alias("priority"))
    candidates = candidates.filter(F.col("priority") <= 2 * sample_size).distinct()
    return F.broadcast(candidates.orderBy("priority", "doc_id").limit(sample_size))
