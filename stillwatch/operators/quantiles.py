"""Exact quantiles for arbitrarily large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame, key: str, value: str, bucket_width: int, **percentiles: int
) -> DataFrame:
    """Return each key's row count (``size``) and a column for each named percentile.

    Uses the nearest-rank method: the value at 1-based rank ceil(size * percentile / 100) in
    ascending order. A histogram locates the bucket that contains each rank, and only that
    bucket's distinct values are sorted. The values are integers, so no task sorts more than
    ``bucket_width`` of them. The input is scanned twice.
    """
    df = df.withColumn("bucket", F.col(value) - F.pmod(value, bucket_width))
    key_window = Window.partitionBy(key)
    rank_exprs = ", ".join(
        f"'{name}', (size * {p} + 99) div 100" for name, p in percentiles.items()
    )
    target_buckets = (
        df.groupBy(key, "bucket")
        .count()
        .withColumn("size", F.sum("count").over(key_window))
        .withColumn(
            "before", F.sum("count").over(key_window.orderBy("bucket")) - F.col("count")
        )
        .selectExpr("*", f"stack({len(percentiles)}, {rank_exprs}) AS (name, place)")
        .filter("place - before BETWEEN 1 AND count")
        .drop("count")
    )
    bucket_window = Window.partitionBy(key, "bucket", "name").orderBy(value)
    return (
        df.groupBy(key, "bucket", value)
        .count()
        .join(target_buckets, [key, "bucket"])
        .withColumn("reached", F.col("before") + F.sum("count").over(bucket_window))
        .filter("reached >= place")
        .groupBy(key, "size")
        .agg(
            *(
                F.expr(f"min({value}) FILTER (WHERE name = '{n}') AS {n}")
                for n in percentiles
            )
        )
    )
