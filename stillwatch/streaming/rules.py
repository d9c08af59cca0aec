"""Sessionization rules for one camera's samples in a micro-batch. Times are epoch microseconds."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from stillwatch.functions.times import MICROS_PER_SECOND

SESSION_FIELDS = "start bigint, end bigint, events bigint"

_MAX_INT64 = np.iinfo(np.int64).max


class Session(NamedTuple):
    """State of an open session. Its size is constant regardless of session length."""

    start: int
    end: int
    events: int


class SessionBatch(NamedTuple):
    """Time-ordered sessions as columns. ``stopped`` marks those closed by a non-moving sample."""

    start: np.ndarray
    end: np.ndarray
    events: np.ndarray
    stopped: np.ndarray
    closed: np.ndarray

    def still_open(self) -> Session | None:
        return None if self.closed.all() else self.last()

    def last(self) -> Session:
        return Session(int(self.start[-1]), int(self.end[-1]), int(self.events[-1]))

    def closed_columns(self) -> dict[str, np.ndarray]:
        return {
            name: getattr(self, name)[self.closed]
            for name in (*Session._fields, "stopped")
        }


@dataclass(frozen=True)
class SessionRule:
    silence: int
    max_duration: int | None = None
    stops_when_still: bool = False

    def deadline[T: (int, np.ndarray)](self, start: T, end: T) -> T:
        """Return the time at which a session closes if no further motion occurs."""
        deadline_second = end // MICROS_PER_SECOND + self.silence
        if self.max_duration is not None:
            deadline_second = np.minimum(
                deadline_second, start // MICROS_PER_SECOND + self.max_duration
            )
        return deadline_second * MICROS_PER_SECOND

    def advance(
        self,
        session: Session | None,
        timestamps: np.ndarray,
        is_moving: np.ndarray,
        now: int,
    ) -> SessionBatch:
        """Apply time-ordered samples and return the updated ``session`` followed by any new ones.

        ``now`` is the watermark: no more samples with an earlier timestamp can arrive.
        """
        if session:
            timestamps = np.append(session.end, timestamps)
            is_moving = np.append(True, is_moving)
        moving_indices = np.flatnonzero(is_moving)
        start_times = timestamps[moving_indices]
        event_counts = np.ones(len(moving_indices), np.int64)
        if session:
            start_times[0], event_counts[0] = session.start, session.events

        is_start = self._openings(
            moving_indices,
            timestamps[moving_indices] // MICROS_PER_SECOND,
            start_times // MICROS_PER_SECOND,
        )
        end_indices = moving_indices[np.roll(is_start, -1)]
        start = start_times[is_start]
        end = timestamps[end_indices]
        deadline = self.deadline(start, end)
        stopped = self.stops_when_still & (
            np.append(timestamps, _MAX_INT64)[end_indices + 1] < deadline
        )
        events = np.add.reduceat(event_counts, np.flatnonzero(is_start))
        return SessionBatch(
            start, end, events, stopped, closed=stopped | (deadline <= now)
        )

    def _openings(
        self, moving_indices: np.ndarray, seconds: np.ndarray, start_seconds: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the moving samples that start a session."""
        is_start = np.ones(len(seconds), bool)
        is_start[1:] = np.diff(seconds) >= self.silence
        if self.stops_when_still:
            is_start[1:] |= np.diff(moving_indices) > 1
        if self.max_duration is not None:
            for start_index, stop_index in pairwise(
                [*np.flatnonzero(is_start), len(is_start)]
            ):
                while (
                    start_index := seconds.searchsorted(
                        start_seconds[start_index] + self.max_duration
                    )
                ) < stop_index:
                    is_start[start_index] = True
        return is_start
