"""Sessionize sampled frames by motion, using one of three rules.

The input has at most one row per key and second, as produced by `sample_latest`, with ``ts`` and
a boolean motion flag. Sessions that are still open at the end of the input are closed. See
`stillwatch.streaming.sessions` for the streaming equivalents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.columns import sha256
from stillwatch.functions.times import (
    HOUR,
    MINUTE,
    time_bucket,
    time_buckets_between,
    seconds_between,
    whole_seconds_between,
)
from stillwatch.operators.capping import build_capped_sessions, collect_seconds_by_block
from stillwatch.operators.ordered import collapse_runs
from stillwatch.operators.sampling import CAMERA_KEYS, filter_moving_frames

# Default thresholds for the session rules, in seconds.
GAP = 60
MAX_DURATION = 120
TIMEOUT = 30

# Session close reasons.
INACTIVITY = "Inactivity"
MAX_DURATION_REACHED = "Max Duration"
MOVEMENT_STOPPED = "Movement Stopped"


def require_positive(**durations: int) -> None:
    for name, value in durations.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1 second, not {value}")


def capped_sessions(
    samples: DataFrame,
    gap: int = GAP,
    max_duration: int = MAX_DURATION,
    flag: str = "movement",
    keys: Sequence[str] = CAMERA_KEYS,
    block_seconds: int = HOUR,
) -> DataFrame:
    """Build sessions that close after ``gap`` seconds without motion or at ``max_duration``.

    Samples without motion do not close a session, so a briefly occluded object stays in one
    session. A sample exactly on a deadline starts the next session. Times are whole seconds.
    """
    require_positive(gap=gap, max_duration=max_duration)
    blocks = collect_seconds_by_block(
        filter_moving_frames(samples, flag), keys, block_seconds
    )
    sessions = build_capped_sessions(blocks, keys, gap, max_duration)
    spans = sessions.select(*keys, *session_span_columns("first", "last", "events"))
    return with_capped_reason(spans, gap, max_duration)


def run_sessions(
    samples: DataFrame,
    timeout: int = TIMEOUT,
    flag: str = "movement",
    keys: Sequence[str] = CAMERA_KEYS,
    block_seconds: int = HOUR,
) -> DataFrame:
    """Sessions of unbroken motion, closed by a still sample or ``timeout`` seconds of silence.

    There is no length limit. Gaps are measured in whole seconds, but reported times are exact.
    """
    require_positive(timeout=timeout)
    within_timeout = whole_seconds_between("previous.ts", "current.ts") < timeout
    runs = collapse_runs(
        samples.withColumn("moving", F.coalesce(flag, F.lit(False))),
        keys,
        fields=["moving"],
        continues=within_timeout & F.expr("previous.moving = current.moving"),
        wanted=F.col("first.moving"),
        block_seconds=block_seconds,
    )
    motion_stopped = whole_seconds_between("last.ts", "next.ts") < timeout
    return runs.select(
        *keys, *run_session_columns("first.ts", "last.ts", "length", motion_stopped)
    )


def gap_sessions(
    samples: DataFrame,
    gap: int = GAP,
    flag: str = "movement",
    keys: Sequence[str] = CAMERA_KEYS,
    block_seconds: int = HOUR,
) -> DataFrame:
    """Build sessions that close after ``gap`` seconds without motion, with no maximum duration."""
    require_positive(gap=gap)
    runs = collapse_runs(
        filter_moving_frames(samples, flag),
        keys,
        fields=[],
        continues=whole_seconds_between("previous.ts", "current.ts") < gap,
        block_seconds=block_seconds,
    )
    span_columns = session_span_columns(
        "unix_seconds(first.ts)", "unix_seconds(last.ts)", "length"
    )
    return runs.select(*keys, *span_columns)


def session_span_columns(
    first_second: str, last_second: str, event_count: str
) -> list[Column]:
    """Return the output columns of a capped or gap session from its first and last epoch second."""
    return [
        F.expr(f"timestamp_seconds({first_second}) AS start_time"),
        F.expr(f"timestamp_seconds({last_second}) AS end_time"),
        F.expr(f"{last_second} - {first_second} AS duration"),
        F.expr(f"{event_count} AS events_processed"),
    ]


def with_capped_reason(sessions: DataFrame, gap: int, max_duration: int) -> DataFrame:
    """Add ``reason``, based on which deadline expires first. A tie counts as inactivity."""
    is_capped = F.col("duration") > max_duration - gap
    return sessions.withColumn(
        "reason", F.when(is_capped, MAX_DURATION_REACHED).otherwise(INACTIVITY)
    )


def run_session_columns(
    start: str, end: str, event_count: str, motion_stopped: Column
) -> list[Column]:
    """Return the output columns of a run session.

    ``motion_stopped`` is true if the session was closed by a sample without motion.
    """
    return [
        F.expr(f"{start} AS start_time"),
        F.expr(f"{end} AS end_time"),
        seconds_between(start, end).alias("duration"),
        F.expr(f"{event_count} AS events_processed"),
        F.when(motion_stopped, MOVEMENT_STOPPED).otherwise(INACTIVITY).alias("reason"),
    ]


def with_session_id(
    sessions: DataFrame, rule: str, keys: Sequence[str] = CAMERA_KEYS
) -> DataFrame:
    """Add ``session_id``, a hash of rule, start and keys that is stable on reruns and retries."""
    natural_key = F.concat_ws("/", F.lit(rule), F.unix_micros("start_time"), *keys)
    return sessions.withColumn("session_id", sha256(natural_key))


def attach_sessions(
    samples: DataFrame,
    sessions: DataFrame,
    keys: Sequence[str] = CAMERA_KEYS,
    **columns: str,
) -> DataFrame:
    """Keep the samples that fall within a session, and enrich them with that session's columns.

    ``columns`` maps each new column name to a SQL expression over the session. The range join
    runs as an equi-join on minute buckets, so a sample is compared only with the few sessions for
    its camera and minute. Both sides grow with the data, so neither is ever broadcast.
    """
    ranges = sessions.withColumn(
        "minute", F.explode(time_buckets_between("start_time", "end_time", MINUTE))
    ).selectExpr(
        "minute",
        *keys,
        "unix_seconds(start_time) AS from_second",
        "unix_seconds(end_time) AS to_second",
        *(f"{expression} AS {name}" for name, expression in columns.items()),
    )
    return (
        samples.withColumn("minute", time_bucket("ts", MINUTE))
        .join(ranges.hint("shuffle_hash"), ["minute", *keys])
        .filter("unix_seconds(ts) BETWEEN from_second AND to_second")
        .selectExpr(*samples.columns, *columns)
    )
