"""Order-dependent operators that never shuffle all rows of one key into a single task.

A window over a camera's full history runs in a single task. These operators split the history
into blocks, process each block independently, and carry only one or two rows per block across
block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwatch.functions.times import HOUR, time_bucket

Aggregate = Callable[[Column | str], Column]


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    continues: Column,
    totals: Mapping[str, Aggregate] | None = None,
    wanted: Column | None = None,
    block_seconds: int = HOUR,
) -> DataFrame:
    """Return one row for each maximal run of a key's consecutive rows (gaps and islands).

    Rows are ordered by ``ts`` and then by ``fields``, with no ties allowed. ``continues`` is a
    predicate over the structs ``previous`` and ``current`` that is true if two adjacent rows
    belong to the same run.

    Each output row has the keys; the structs ``first`` and ``last``; ``next``, the row after the
    run or null; ``length``; and each column in ``totals``, aggregated by its function. These
    functions must be able to merge their own partial results (sum, min or max). ``wanted``
    filters the completed runs.
    """
    totals = totals or {}
    wanted = F.lit(True) if wanted is None else wanted
    run_start_flag = F.when(F.isnotnull("previous") & continues, 0).otherwise(1)
    blocks = df.withColumn("lane", time_bucket("ts", block_seconds))
    runs = _collapse_runs_within_partitions(
        blocks, keys, ["ts", *fields], run_start_flag, totals
    )

    # Only a block's first and last runs can cross a boundary. A null lane puts them in one window
    # partition per key for merging. All other runs are complete and stay in their block's partition.
    is_boundary = F.expr("run = 1 OR next IS NULL")
    runs = runs.filter(is_boundary | wanted).withColumn(
        "lane", F.when(~is_boundary, F.col("lane"))
    )
    return _merge_boundary_runs(
        runs, keys, run_start_flag, {**totals, "length": F.sum}
    ).filter(wanted)


def _collapse_runs_within_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    run_start_flag: Column,
    totals: Mapping[str, Aggregate],
) -> DataFrame:
    partition_by = f"PARTITION BY lane, {', '.join(keys)}"
    order_columns = ", ".join(order)
    window_spec = f"{partition_by} ORDER BY {order_columns}"

    def select_row_by(agg_name: str) -> Column:
        # Aggregate field by field, because aggregating whole structs would require another sort.
        return F.expr(
            f"struct({', '.join(f'{agg_name}({n}, place) AS {n}' for n in order)})"
        )

    lagged = df.selectExpr(
        "*",
        f"struct({order_columns}) AS current",
        f"lag(struct({order_columns})) OVER ({window_spec}) AS previous",
        f"row_number() OVER ({window_spec}) AS place",
    )
    return (
        _with_run_numbers(lagged, run_start_flag, window_spec)
        .groupBy("lane", *keys, "run")
        .agg(
            select_row_by("min_by").alias("first"),
            select_row_by("max_by").alias("last"),
            F.count("*").alias("length"),
            *(aggregate(name).alias(name) for name, aggregate in totals.items()),
        )
        .selectExpr("*", f"lead(first) OVER ({partition_by} ORDER BY run) AS next")
    )


def _merge_boundary_runs(
    runs: DataFrame,
    keys: Sequence[str],
    run_start_flag: Column,
    totals: Mapping[str, Aggregate],
) -> DataFrame:
    window_spec = f"PARTITION BY lane, {', '.join(keys)} ORDER BY first"
    lagged = runs.selectExpr(
        "*",
        "first AS current",
        f"lag(if(next IS NULL, last, NULL)) OVER ({window_spec}) AS previous",
        f"coalesce(next, lead(first) OVER ({window_spec})) AS following",
    )
    return (
        _with_run_numbers(lagged, run_start_flag, window_spec)
        .groupBy("lane", *keys, "run")
        .agg(
            F.expr("min(first) AS first"),
            F.expr("max(last) AS last"),
            F.expr("max_by(following, last) AS next"),
            *(aggregate(name).alias(name) for name, aggregate in totals.items()),
        )
        .drop("lane", "run")
    )


def _with_run_numbers(
    df: DataFrame, run_start_flag: Column, window_spec: str
) -> DataFrame:
    run_number = F.expr(f"sum(opens) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)")
    return df.withColumn("opens", run_start_flag).withColumn("run", run_number)


def with_previous_second(
    samples: DataFrame, keys: Sequence[str], within: int, block_seconds: int = HOUR
) -> DataFrame:
    """Add ``previous_second``, the epoch second of the key's previous sample.

    It is null unless that sample is less than ``within`` seconds earlier.
    """
    block_seconds = max(block_seconds, within)
    second = "unix_seconds(ts)"
    current_block = f"floor({second} / {block_seconds})"
    # Replicate samples near the end of a block into the next one, so lag works across boundaries.
    blocks = (
        f"sequence({current_block}, floor(({second} + {within} - 1) / {block_seconds}))"
    )
    previous = f"lag({second}) OVER (PARTITION BY block, {', '.join(keys)} ORDER BY ts)"
    return (
        samples.selectExpr("*", f"explode({blocks}) AS block")
        .selectExpr("*", f"{previous} AS previous")
        .filter(f"block = {current_block}")
        .selectExpr(
            *samples.columns,
            f"if({second} - previous < {within}, previous, NULL) AS previous_second",
        )
    )


def with_running_sum(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add the running sum of ``value`` per key, up to and including the current row.

    ``block`` splits a key's rows into groups that fit in one task, and must be non-decreasing
    along ``order``. The input is scanned twice, once only for the block totals, so materialize it
    if it is expensive to compute.
    """
    partials = _with_partial_running_aggregates(df, F.sum, value, keys, order, block)
    return partials.selectExpr(
        *df.columns, f"within_block + coalesce(before_block, 0) AS {name}"
    )


def with_running_max(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add the running maximum of ``value`` per key. See `with_running_sum` for details."""
    partials = _with_partial_running_aggregates(df, F.max, value, keys, order, block)
    return partials.selectExpr(
        *df.columns, f"greatest(within_block, before_block) AS {name}"
    )


def _with_partial_running_aggregates(
    df: DataFrame,
    aggregate: Aggregate,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    group_keys = ["block", *keys]
    df = df.withColumn("block", block)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = (
        df.groupBy(*group_keys)
        .agg(aggregate(value).alias("total"))
        .select(
            *group_keys, aggregate("total").over(preceding_window).alias("before_block")
        )
    )
    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn("within_block", aggregate(value).over(running_window)).join(
        preceding_totals, group_keys
    )
