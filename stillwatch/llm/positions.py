"""Assign global row numbers in sort order without moving all rows to a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.runtime import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def with_global_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add each row's 0-based ``position`` in the sort order. Ties are broken arbitrarily.

    Rows are range-partitioned, which can split a skewed leading key across partitions, then sorted
    and materialized to keep their positions stable. Only partition sizes are collected to the
    driver. The input is computed twice, because Spark samples it to choose the range boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets, start_position = [], 0
    for partition_index in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{start_position - (partition_index << _ROW_INDEX_BITS)}L")
        start_position += partition_sizes.get(partition_index, 0)
    offset = F.expr(f"array({', '.join(offsets)})")[partition_id]
    return indexed_df.withColumn("position", F.col("position") + offset)
