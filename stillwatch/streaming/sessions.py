"""Streaming sessionization, motion alerts and camera status.

The input is the output of `sample_latest` on a watermarked stream. That step is partitioned by
camera and second, handles all out-of-order data, and emits at most one row per camera and second,
in event-time order. Even the busiest camera is therefore cheap to process here, and its state is
three numbers. Output columns match those of `stillwatch.operators.sessions`.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from stillwatch.functions.times import MICROS_PER_SECOND
from stillwatch.operators.sampling import filter_moving_frames
from stillwatch.operators.sessions import (
    GAP,
    MAX_DURATION,
    TIMEOUT,
    require_positive,
    run_session_columns,
    session_span_columns,
    with_capped_reason,
)
from stillwatch.streaming.packing import pack_samples, unpack_samples
from stillwatch.streaming.rules import SESSION_FIELDS, SessionRule, Session

Chunks = Iterator[pd.DataFrame]
ProcessorResult = tuple[Session | None, dict]


def capped_sessions(
    samples: DataFrame,
    gap: int = GAP,
    max_duration: int = MAX_DURATION,
    tally: bool = False,
) -> DataFrame:
    """Emit each capped session once, when event time passes its deadline.

    If ``tally`` is set, also emit rows with null session columns that carry the
    ``events_received`` count for each micro-batch.
    """
    require_positive(gap=gap, max_duration=max_duration)
    processor = (_CountingSessionProcessor if tally else _ClosedSessionProcessor)(
        SessionRule(gap, max_duration)
    )
    closed_sessions = processor.apply_to(filter_moving_frames(samples))
    return to_capped_sessions(closed_sessions, gap, max_duration, *processor.tallies)


def to_capped_sessions(
    closed_sessions: DataFrame, gap: int, max_duration: int, *extra_columns: str
) -> DataFrame:
    """Convert rows of ``camera_id`` and `Session` fields to the public capped session schema."""
    span_columns = session_span_columns(
        f"start div {MICROS_PER_SECOND}", f"end div {MICROS_PER_SECOND}", "events"
    )
    return with_capped_reason(
        closed_sessions.select("camera_id", *span_columns, *extra_columns),
        gap,
        max_duration,
    )


def run_sessions(
    samples: DataFrame, timeout: int = TIMEOUT, tally: bool = False
) -> DataFrame:
    """Each run of unbroken motion once, at the first still sample or when it times out."""
    require_positive(timeout=timeout)
    processor = (_CountingSessionProcessor if tally else _ClosedSessionProcessor)(
        SessionRule(timeout, stops_when_still=True)
    )
    start = "timestamp_micros(start)"
    end = "timestamp_micros(end)"
    columns = run_session_columns(start, end, "events", F.col("stopped"))
    return processor.apply_to(samples).select("camera_id", *columns, *processor.tallies)


def gap_sessions(samples: DataFrame, gap: int = GAP) -> DataFrame:
    """Emit each session window once, after ``gap`` seconds without motion."""
    require_positive(gap=gap)
    # Shorten the gap, because Spark would otherwise merge samples exactly one gap apart.
    session_window = F.session_window(
        F.window_time("window"), f"{gap * 1000 - 500} milliseconds"
    )
    sessions = (
        filter_moving_frames(samples)
        .groupBy(session_window, "camera_id")
        .agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            F.count("*").alias("events"),
        )
    )
    span_columns = session_span_columns(
        "unix_seconds(first)", "unix_seconds(last)", "events"
    )
    return sessions.select("camera_id", *span_columns)


def motion_alerts(
    samples: DataFrame, gap: int = GAP, max_duration: int = MAX_DURATION
) -> DataFrame:
    """Emit each sample that opens a capped session, with the seconds since the previous motion."""
    require_positive(gap=gap, max_duration=max_duration)
    alerts = _AlertProcessor(SessionRule(gap, max_duration)).apply_to(
        filter_moving_frames(samples)
    )
    return alerts.selectExpr(
        "camera_id",
        "timestamp_micros(at) AS ts",
        "frame_id",
        f"timestamp_seconds(at div {MICROS_PER_SECOND} + {max_duration}) AS closes_by",
        f"nullif(at div {MICROS_PER_SECOND} - previous div {MICROS_PER_SECOND}, 0) AS quiet_seconds",
    )


def camera_status(
    samples: DataFrame, gap: int = GAP, max_duration: int = MAX_DURATION
) -> DataFrame:
    """Emit the latest sample and open capped session of each camera updated in a micro-batch."""
    require_positive(gap=gap, max_duration=max_duration)
    statuses = _StatusProcessor(SessionRule(gap, max_duration)).apply_to(samples)
    return statuses.selectExpr(
        "camera_id",
        "timestamp_micros(at) AS last_ts",
        "frame_id AS last_frame_id",
        "moving",
        f"if(events > 0, timestamp_seconds(start div {MICROS_PER_SECOND}), NULL) AS open_since",
        "nullif(events, 0) AS open_events",
        "if(events > 0, timestamp_micros(deadline), NULL) AS closes_at",
    )


class _CameraProcessor(StatefulProcessor):
    """Applies a session rule per camera and keeps the session in state between micro-batches."""

    ties: tuple[str, ...] = ("frame_id",)
    returns: str

    def __init__(self, rule: SessionRule):
        self.rule = rule

    def apply_to(self, samples: DataFrame) -> DataFrame:
        by_camera = pack_samples(samples, *self.ties).groupBy("camera_id")
        return by_camera.transformWithStateInPandas(
            self,
            f"camera_id string, {self.returns}",
            outputMode="Append",
            timeMode="EventTime",
        )

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("session", SESSION_FIELDS)

    def handleInputRows(
        self, key: tuple, rows: Chunks, timerValues: TimerValues
    ) -> Chunks:
        old_session = self._stored()
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        new_session, columns = self.advance(
            old_session, unpack_samples(rows, len(self.ties)).T, watermark
        )
        if new_session != old_session:
            self._store(old_session, new_session)
        if any(map(len, columns.values())):
            yield pd.DataFrame({"camera_id": key[0], **columns})

    @abstractmethod
    def advance(
        self, session: Session | None, samples: np.ndarray, watermark: int
    ) -> ProcessorResult:
        """Process columnar ``samples`` and return the new session state and the columns to emit."""

    def _stored(self) -> Session | None:
        fields = self.state.get()
        return Session(*fields) if fields else None

    def _store(self, old_session: Session | None, new_session: Session | None) -> None:
        if new_session:
            self.state.update(tuple(new_session))
        else:
            self.state.clear()


class _ClosedSessionProcessor(_CameraProcessor):
    """Emits closed sessions. A timer closes a session at its deadline if no later sample does."""

    ties = ()
    tallies: tuple[str, ...] = ()
    returns = f"{SESSION_FIELDS}, stopped boolean"

    def advance(
        self, session: Session | None, samples: np.ndarray, watermark: int
    ) -> ProcessorResult:
        progress = self.rule.advance(session, *samples, now=watermark)
        return progress.still_open(), progress.closed_columns()

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Chunks:
        session = self._stored()
        self.state.clear()
        zero_counts = dict.fromkeys(self.tallies, 0)
        yield pd.DataFrame(
            {"camera_id": key, **session._asdict(), "stopped": False, **zero_counts}
        )

    def _store(self, old_session: Session | None, new_session: Session | None) -> None:
        super()._store(old_session, new_session)
        if old_session:
            self.handle.deleteTimer(self._timer_millis(old_session))
        if new_session:
            self.handle.registerTimer(self._timer_millis(new_session))

    def _timer_millis(self, session: Session) -> int:
        return int(self.rule.deadline(session.start, session.end)) // 1000


class _CountingSessionProcessor(_ClosedSessionProcessor):
    """Emits closed sessions, plus a row counting the camera's motion samples in the micro-batch."""

    tallies = ("events_received",)
    returns = f"{_ClosedSessionProcessor.returns}, events_received bigint"

    def advance(
        self, session: Session | None, samples: np.ndarray, watermark: int
    ) -> ProcessorResult:
        new_session, closed_columns = super().advance(session, samples, watermark)
        columns = {
            name: np.append(values.astype(object), None)
            for name, values in closed_columns.items()
        }
        return new_session, columns | {
            "events_received": np.append(
                0 * closed_columns["events"], samples[-1].sum()
            )
        }


class _AlertProcessor(_CameraProcessor):
    """Emits each session's first sample. Keeps the last session in state to compute idle time."""

    returns = "at bigint, frame_id bigint, previous bigint"

    def advance(
        self, session: Session | None, samples: np.ndarray, watermark: int
    ) -> ProcessorResult:
        timestamps, frame_ids, moving = samples
        progress = self.rule.advance(session, timestamps, moving, now=watermark)
        is_new = progress.start >= timestamps[0]
        starts = progress.start[is_new]
        previous_ends = np.append(timestamps[0], progress.end[:-1])[is_new]
        alerts = {
            "at": starts,
            "frame_id": frame_ids[timestamps.searchsorted(starts)],
            "previous": previous_ends,
        }
        return progress.last(), alerts


class _StatusProcessor(_CameraProcessor):
    """Emits the latest sample and open session.

    Sessions close on the camera's own event time, never on the watermark.
    """

    returns = (
        f"at bigint, frame_id bigint, moving boolean, {SESSION_FIELDS}, deadline bigint"
    )

    def advance(
        self, session: Session | None, samples: np.ndarray, watermark: int
    ) -> ProcessorResult:
        timestamps, frame_ids, moving = samples
        session = self.rule.advance(
            session, timestamps, moving, now=timestamps[-1]
        ).still_open()
        output_session = session or Session(0, 0, 0)
        latest = {
            "at": timestamps[-1],
            "frame_id": frame_ids[-1],
            "moving": bool(moving[-1]),
        }
        row = (
            latest
            | output_session._asdict()
            | {"deadline": self.rule.deadline(output_session.start, output_session.end)}
        )
        return session, {name: [value] for name, value in row.items()}
