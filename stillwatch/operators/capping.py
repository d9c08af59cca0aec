"""Sessionize motion samples with a maximum session duration, in parallel across time blocks.

A session's deadline is measured from its own first sample, so during continuous motion each
session boundary depends on all earlier ones. However, the only state carried from one time block
to the next is the open session's deadline, and a cap of n seconds allows only n possible values.

Each segment (a run of samples within one block) therefore precomputes a transition table from
incoming to outgoing deadline. Chaining these small tables resolves every segment's actual
deadline, after which all segments are split in parallel. No group holds more than one block of a
camera's samples, and a chain grows by only about a kilobyte per hour of continuous motion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stillwatch.functions.columns import evaluate_once
from stillwatch.functions.times import HOUR, time_bucket
from stillwatch.operators.sampling import require_time_and_keys


def collect_seconds_by_block(
    samples: DataFrame, keys: Sequence[str], block_seconds: int = HOUR
) -> DataFrame:
    """Collect sample times into a sorted array of epoch ``seconds`` per key and time block."""
    # Make block_start non-nullable like the other keys, since it is used twice and is a join key.
    block_start = F.coalesce(time_bucket("ts", block_seconds) * block_seconds, F.lit(0))
    return (
        require_time_and_keys(samples, keys)
        .groupBy(block_start.alias("block_start"), *keys)
        .agg(F.expr("sort_array(collect_list(unix_seconds(ts))) AS seconds"))
        .withColumn("block_end", F.expr(f"block_start + {block_seconds}"))
    )


def build_capped_sessions(
    blocks: DataFrame, keys: Sequence[str], gap: int | str, max_duration: int | str
) -> DataFrame:
    """Sessionize the output of `collect_seconds_by_block`.

    Each session has the keys, its ``first`` and ``last`` second, and an ``events`` count. ``gap``
    and ``max_duration`` are either numbers of seconds or names of key columns that hold them.
    """
    segments = _split_at_gaps(blocks, gap)
    incoming_deadlines = _propagate_deadlines(segments, keys, gap, max_duration)
    deadlines_sql = f"""
        aggregate({_session_slots_sql(max_duration)}, array(if(receiver = first, received, first)),
                  (known, _) -> known || array({_next_deadline_sql("element_at(known, -1)", max_duration)}))"""
    start_sql = f"deadline - {max_duration}"
    partial_sessions = (
        _with_ranks(segments.join(incoming_deadlines, ["block_start", *keys], "left"))
        .withColumn("deadline", F.expr(f"explode(array_distinct({deadlines_sql}))"))
        .filter("deadline > first")
        .selectExpr(
            *keys,
            f"{start_sql} AS first",
            f"seconds[{_count_before_sql('deadline')} - 1] AS last",
            f"{_count_before_sql('deadline')} - {_count_before_sql(start_sql)} AS events",
        )
    )
    return partial_sessions.groupBy("first", *keys).agg(
        F.max("last").alias("last"), F.sum("events").alias("events")
    )


def _split_at_gaps(blocks: DataFrame, gap: int | str) -> DataFrame:
    """Explode each block into segments whose consecutive samples are less than ``gap`` apart."""
    boundaries_sql = f"""
        filter(sequence(0, size(seconds)),
               i -> coalesce(get(seconds, i) - get(seconds, i - 1) >= {gap}, true))"""
    segments_sql = """
        transform(slice(cuts, 2, size(cuts)),
                  (cut, i) -> slice(seconds, cuts[i] + 1, cut - cuts[i]))"""
    return (
        blocks.withColumn("cuts", evaluate_once(F.expr(boundaries_sql)))
        .withColumn("seconds", F.explode(F.expr(segments_sql)))
        .drop("cuts")
        .selectExpr("*", "seconds[0] AS first", "element_at(seconds, -1) AS last")
    )


def _with_ranks(segments: DataFrame) -> DataFrame:
    """Add ``ranks``: the number of earlier samples for each second from ``first`` to ``last``."""
    delta_sql = "int(coalesce(s - get(seconds, i - 1), 1))"
    ranks_sql = f"flatten(transform(seconds, (s, i) -> array_repeat(i, {delta_sql})))"
    return segments.withColumn("ranks", evaluate_once(F.expr(ranks_sql)))


def _count_before_sql(second: str) -> str:
    return f"coalesce(get(ranks, int(greatest({second} - first, 0))), size(seconds))"


def _next_deadline_sql(deadline: str, max_duration: int | str) -> str:
    """Return SQL for the next session's deadline, or ``deadline`` if the segment is exhausted."""
    return f"coalesce(get(seconds, {_count_before_sql(deadline)}) + {max_duration}, {deadline})"


def _session_slots_sql(max_duration: int | str) -> str:
    """Return SQL for an array sized to the maximum number of sessions starting in a segment."""
    return f"sequence(first, last, bigint({max_duration}))"


def _propagate_deadlines(
    segments: DataFrame, keys: Sequence[str], gap: int | str, max_duration: int | str
) -> DataFrame:
    """Resolve the incoming deadline of each block that continues motion from an earlier block.

    ``received`` is the deadline, and ``receiver`` is the first second of the segment it applies to.
    """
    near_block_start = f"first - {gap} < block_start"
    near_block_end = f"last + {gap} > block_end"
    transitions_sql = f"""
        transform(sequence(first, if({near_block_start}, first + {max_duration} - 1, first)),
                  given -> aggregate({_session_slots_sql(max_duration)}, given,
                                     (deadline, _) -> {_next_deadline_sql("deadline", max_duration)}))"""
    boundary_segments = _with_ranks(
        segments.filter(f"{near_block_start} OR {near_block_end}")
    ).selectExpr(
        *keys,
        "block_start",
        "first",
        "last",
        f"if({near_block_end}, {transitions_sql}, NULL) AS handed_on",
    )

    window = Window.partitionBy(*keys).orderBy("first")
    chains = (
        boundary_segments.withColumn(
            "pause", F.col("first") - F.lag("last").over(window)
        )
        .withColumn("chain", F.count_if(F.expr(f"pause >= {gap}")).over(window))
        .groupBy(*keys, "chain")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(block_start, first, handed_on))) AS links"
            )
        )
        .filter("size(links) > 1")
    )
    incoming_deadlines_sql = """
        aggregate(slice(links, 1, size(links) - 1), array(links[0].first),
                  (known, link) -> known || array(greatest(
                      link.handed_on[int(element_at(known, -1) - link.first)],
                      links[size(known)].first)))"""
    block_deadlines_sql = f"""
        zip_with(links, {incoming_deadlines_sql},
                 (link, deadline) -> struct(link.block_start AS block_start,
                                            link.first AS receiver, deadline AS received))"""
    return chains.selectExpr(
        *keys, f"inline(slice({block_deadlines_sql}, 2, size(links)))"
    )
