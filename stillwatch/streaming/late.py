"""Streaming jobs with zero allowed lateness, measured against each camera's own event time.

Spark's watermark is shared by all cameras and only advances between micro-batches. Here an entry
is late if an earlier arrival from the same camera has a later event-time second, regardless of
batch boundaries. Micro-batches must be in arrival order; row order within a batch is irrelevant.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stillwatch.functions.times import DAY, MICROS_PER_SECOND
from stillwatch.operators.joins import Lookup
from stillwatch.operators.lateness import with_max_event_second
from stillwatch.operators.sampling import CAMERA_KEYS, ENTRY_TIEBREAKERS, sample_entries
from stillwatch.operators.sessions import GAP, MAX_DURATION, require_positive
from stillwatch.runtime import cached, run_concurrently
from stillwatch.sources.store import KeyedTable
from stillwatch.streaming.job import END_OF_TIME_MICROS, LiveJob
from stillwatch.streaming.packing import pack_samples, unpack_samples
from stillwatch.streaming.rules import SESSION_FIELDS, SessionRule, Session
from stillwatch.streaming.sessions import to_capped_sessions

logger = logging.getLogger(__name__)

_CLOCKS_SCHEMA = (
    "camera_id string, reached bigint, last_arrival timestamp, last_entry bigint"
)
ENTRIES_SCHEMA = (
    "camera_id string, ts timestamp, frame_id bigint, entry_id bigint, movement boolean"
)


def late_frames_job(entries: DataFrame, output: str) -> LiveJob:
    """Append each entry exactly once, to either ``on_time`` or ``late`` with ``seconds_behind``."""
    job = LiveJob(entries.sparkSession, output)
    _route_late_entries(job, entries, keep=lambda on_time: on_time)
    return job


def on_time_sessions_job(
    entries: DataFrame, output: str, gap: int = GAP, max_duration: int = MAX_DURATION
) -> LiveJob:
    """Append capped sessions of on-time entries to ``sessions`` and route the rest to ``late``.

    A session closes as soon as its camera's event time passes the session deadline.
    """
    require_positive(gap=gap, max_duration=max_duration)
    job = LiveJob(entries.sparkSession, output)
    _route_late_entries(job, entries, keep=sample_entries)
    packed_samples = pack_samples(
        job.log("on_time").watch(ENTRIES_SCHEMA), *ENTRY_TIEBREAKERS
    )
    # Use a constant event time so the watermark only advances at the end of the input.
    packed_samples = packed_samples.withColumn("clock", F.timestamp_seconds(F.lit(1)))
    closed_sessions = (
        job.with_watermark(packed_samples, lateness=DAY, clock="clock")
        .where(f"unix_micros(clock) < {END_OF_TIME_MICROS}")
        .groupBy("camera_id")
        .applyInPandasWithState(
            partial(_sessionize_by_camera_clock, SessionRule(gap, max_duration)),
            f"camera_id string, {SESSION_FIELDS}, stopped boolean",
            f"newest binary, {SESSION_FIELDS}",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    job.append_to("sessions", to_capped_sessions(closed_sessions, gap, max_duration))
    return job


def report_dropped(job: LiveJob) -> int:
    """Log and return the number of late entries dropped so far."""
    dropped_count = job.table("late").count()
    logger.info("%d late entries dropped in %s", dropped_count, job.output)
    return dropped_count


def _route_late_entries(
    job: LiveJob, entries: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> None:
    """Route entries to ``late`` or ``on_time``, tracking per-camera high-water marks in ``clocks``.

    A stateful operator would send all of a camera's entries to one task. Storing the high-water
    marks in a table lets a micro-batch be partitioned by time as well.
    """
    late_table = job.log("late")
    clocks_table = KeyedTable(job.spark, job.path("clocks"), CAMERA_KEYS)

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        previous_clocks = clocks_table.read(before=batch_id, schema=_CLOCKS_SCHEMA)
        new_entries = (
            Lookup(previous_clocks, "camera_id", traffic=batch)
            .join(with_max_event_second(batch), "left")
            .where("entry_id IS DISTINCT FROM last_entry")
            .selectExpr(
                *("entry_id", "camera_id", "ts", "frame_id", "movement", "arrived_at"),
                "greatest(newest_second, reached) - unix_seconds(ts) AS seconds_behind",
            )
        )
        with cached(new_entries) as with_lateness:
            on_time = with_lateness.where("seconds_behind = 0").drop("seconds_behind")
            run_concurrently(
                partial(
                    late_table.write,
                    with_lateness.where("seconds_behind > 0"),
                    batch_id,
                ),
                partial(job.pass_on, "on_time", keep(on_time), batch_id),
                partial(
                    clocks_table.write,
                    _advance_clocks(previous_clocks, with_lateness),
                    batch_id,
                ),
            )

    job.add("divert", entries.writeStream.foreachBatch(route_batch))


def _advance_clocks(clocks: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the updated high-water mark and last entry for each camera in ``entries``.

    Duplicates arrive together, so only those of the last entry can span a batch boundary.
    """
    updates = entries.selectExpr(
        "camera_id", "unix_seconds(ts)", "arrived_at", "entry_id"
    )
    last_entry = F.expr("max(struct(last_arrival, last_entry)) AS last")
    affected_clocks = clocks.join(
        updates.select("camera_id").distinct(), "camera_id", "left_semi"
    )
    latest = (
        affected_clocks.union(updates)
        .groupBy("camera_id")
        .agg(F.max("reached").alias("reached"), last_entry)
    )
    return latest.select("camera_id", "reached", "last.*")


def _sessionize_by_camera_clock(
    rule: SessionRule, key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Sessionize one camera's samples and emit its closed sessions.

    The state holds the open session and the latest sample, which is buffered until a sample from
    a later second arrives.
    """
    buffered_sample, *session_fields = state.getOption or (b"", 0, 0, 0)
    open_session = Session(*session_fields) if session_fields[-1] else None
    samples = unpack_samples(
        chunks, len(ENTRY_TIEBREAKERS), earlier=bytes(buffered_sample)
    )
    seconds = samples[:, 0] // MICROS_PER_SECOND
    now = END_OF_TIME_MICROS if state.hasTimedOut else samples[-1, 0]
    finalized = samples[np.diff(seconds, append=now // MICROS_PER_SECOND) > 0]
    sessions = rule.advance(open_session, finalized[:, 0], finalized[:, -1], now)

    if state.hasTimedOut:
        state.remove()
    else:
        state.update((samples[-1].tobytes(), *(sessions.still_open() or (0, 0, 0))))
        state.setTimeoutTimestamp(state.getCurrentWatermarkMs() + 1)
    if sessions.closed.any():
        yield pd.DataFrame({"camera_id": key[0], **sessions.closed_columns()})
