"""Running aggregates, updated incrementally by each micro-batch without rescanning history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.sources.store import KeyedTable, SnapshotTable


def add_to_counters(
    table: KeyedTable | SnapshotTable, new: DataFrame, batch_id: int
) -> None:
    """Merge a batch's counters into a keyed table by key, or into a single-row snapshot table.

    Columns are summed, except that ``<name>_min`` and ``<name>_max`` take the minimum and maximum,
    and ``<name>_mean`` is recomputed as ``<name>_sum / sessions_processed``. Replaying a batch is
    a no-op.
    """
    existing_df = table.read(before=batch_id, schema=new.schema).alias("stored")
    if table.key:
        join_condition = F.expr(
            " AND ".join(f"stored.{name} <=> new.{name}" for name in table.key)
        )
        existing_df = existing_df.join(new.alias("new"), join_condition, "left_semi")
    agg_exprs = (
        _merge_counter(name).alias(name)
        for name in new.columns
        if name not in table.key
    )
    table.write(
        new.unionByName(existing_df).groupBy(*table.key).agg(*agg_exprs), batch_id
    )


def _merge_counter(column: str) -> Column:
    metric, _, suffix = column.rpartition("_")
    if suffix == "mean":
        return F.try_divide(F.sum(f"{metric}_sum"), F.sum("sessions_processed"))
    return {"min": F.min, "max": F.max}.get(suffix, F.sum)(column)
