"""Streaming job that incrementally updates the flag job's counters using per-camera event time.

Micro-batches must follow the order in which the broker appended the records. Batch boundaries do
not affect the counters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.times import MICROS_PER_SECOND, MINUTE, time_bucket
from stillwatch.operators.folding import fold_groups
from stillwatch.operators.joins import Lookup
from stillwatch.operators.messages import decode_messages, rejected_records
from stillwatch.operators.metrics import duration_aggregates
from stillwatch.operators.ordered import with_running_max
from stillwatch.operators.sampling import (
    CAMERA_KEYS,
    MESSAGE_TIEBREAKERS,
    sample_latest,
)
from stillwatch.operators.sessions import GAP, MAX_DURATION, require_positive
from stillwatch.runtime import cached, run_concurrently
from stillwatch.sources.store import KeyedTable
from stillwatch.streaming.counters import add_to_counters
from stillwatch.streaming.job import LiveJob
from stillwatch.streaming.packing import pack_samples, unpack_samples
from stillwatch.streaming.rules import SESSION_FIELDS, SessionRule, Session

_ARRIVAL_ORDER = ("appended_at", "partition_no", "log_offset")
_STATE_SCHEMA = (
    f"camera_id string, reached bigint, newest binary, open struct<{SESSION_FIELDS}>"
)
_BATCH_STATS_SCHEMA = (
    "received bigint, closed array<struct<duration bigint, events bigint>>"
)


def counters_job(
    records: DataFrame, output: str, gap: int = GAP, max_duration: int = MAX_DURATION
) -> LiveJob:
    """Maintain one row per camera in ``counters``, plus a grand total with a null ``camera_id``.

    A message goes to ``late`` if an earlier arrival from the same camera has a later event-time
    second, and to ``rejects`` if it is malformed. A capped session is counted once its camera's
    event time reaches its deadline; the end of the input does not close sessions. Each batch
    upserts only the cameras it contains.
    """
    require_positive(gap=gap, max_duration=max_duration)
    job = LiveJob(records.sparkSession, output)
    states_table, counters_table = (
        KeyedTable(job.spark, job.path(t), CAMERA_KEYS) for t in ("states", "counters")
    )
    update_state = partial(_update_camera_state, SessionRule(gap, max_duration))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        messages = batch.filter("error IS NULL")
        camera_ids = messages.select("camera_id").distinct()
        previous_states = states_table.read(before=batch_id, schema=_STATE_SCHEMA).join(
            camera_ids, "camera_id", "left_semi"
        )
        with cached(previous_states), cached(
            _with_lateness(messages, previous_states)
        ) as with_lateness:
            samples = sample_latest(
                with_lateness.filter("seconds_behind = 0"), MESSAGE_TIEBREAKERS
            )
            inputs = pack_samples(samples, *MESSAGE_TIEBREAKERS).unionByName(
                previous_states, True
            )
            with cached(
                fold_groups(
                    inputs,
                    CAMERA_KEYS,
                    [],
                    update_state,
                    f"{_STATE_SCHEMA}, {_BATCH_STATS_SCHEMA}",
                )
            ) as new_states:
                run_concurrently(
                    partial(
                        job.log("rejects").write, rejected_records(batch), batch_id
                    ),
                    partial(
                        job.log("late").write,
                        with_lateness.filter("seconds_behind > 0"),
                        batch_id,
                    ),
                    partial(
                        states_table.write,
                        new_states.select(previous_states.columns),
                        batch_id,
                    ),
                    partial(
                        add_to_counters,
                        counters_table,
                        _counter_increments(with_lateness, new_states),
                        batch_id,
                    ),
                )

    decoded = decode_messages(records, "flag").drop("payload")
    decoded = decoded.withColumn(
        "msg_value", F.expr("if(error IS NULL, NULL, msg_value)")
    )
    job.for_each_batch("counters", decoded, process_batch)
    return job


def _with_lateness(messages: DataFrame, previous_states: DataFrame) -> DataFrame:
    projected = messages.select(
        "camera_id", "ts", "frame_id", *_ARRIVAL_ORDER, "movement"
    )
    # Records published to a directory have no broker timestamp, so fall back to event time.
    projected = projected.withColumn("appended_at", F.coalesce("appended_at", "ts"))
    event_second = F.unix_seconds("ts")
    arrival_bucket = time_bucket("appended_at", 10 * MINUTE)
    with_max_second = with_running_max(
        projected,
        "newest_second",
        event_second,
        CAMERA_KEYS,
        _ARRIVAL_ORDER,
        arrival_bucket,
    )
    high_water_marks = Lookup(
        previous_states.select("camera_id", "reached"), "camera_id", traffic=projected
    )
    seconds_behind = (F.greatest("newest_second", "reached") - event_second).alias(
        "seconds_behind"
    )
    return high_water_marks.join(with_max_second, "left").select(
        *projected.columns, seconds_behind
    )


def _update_camera_state(rule: SessionRule, rows: Iterator[dict]) -> Iterator[dict]:
    """Yield a camera's updated state and its statistics for this batch.

    The latest sample is buffered in the state, as another from the same second may replace it.
    """
    rows = list(rows)
    state = next((row for row in rows if row["newest"]), {"newest": b"", "open": None})
    packed_chunk = {"packed": [row["packed"] for row in rows if row["packed"]]}
    samples = unpack_samples(
        [packed_chunk], len(MESSAGE_TIEBREAKERS), earlier=state["newest"]
    )
    finalized = samples[:-1][np.diff(samples[:, 0] // MICROS_PER_SECOND) > 0]
    latest = samples[-1]
    open_session = state["open"] and Session(**state["open"])
    sessions = rule.advance(
        open_session, finalized[:, 0], finalized[:, -1], now=latest[0]
    )
    closed = sessions.closed_columns()
    already_counted = np.frombuffer(state["newest"], np.int64)[-1:]
    yield {
        "camera_id": rows[0]["camera_id"],
        "reached": latest[0] // MICROS_PER_SECOND,
        "newest": latest.tobytes(),
        "open": sessions.still_open(),
        "received": finalized[:, -1].sum() + latest[-1] - already_counted.sum(),
        "closed": list(
            zip(
                closed["end"] // MICROS_PER_SECOND
                - closed["start"] // MICROS_PER_SECOND,
                closed["events"],
            )
        ),
    }


def _counter_increments(messages: DataFrame, new_states: DataFrame) -> DataFrame:
    return (
        messages.selectExpr("camera_id", "seconds_behind > 0 AS late")
        .unionByName(
            new_states.select("camera_id", "received"), allowMissingColumns=True
        )
        .unionByName(
            new_states.select("camera_id", F.inline("closed")), allowMissingColumns=True
        )
        .fillna(0, ["received", "events"])
        .rollup("camera_id")
        .agg(
            F.count("late").alias("messages"),
            F.count_if("late").alias("late_messages"),
            F.sum("received").alias("events_received"),
            F.sum("events").alias("events_processed"),
            F.count("duration").alias("sessions_processed"),
            *duration_aggregates(),
        )
    )
