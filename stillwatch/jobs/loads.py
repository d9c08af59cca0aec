"""Maintain a table of capped sessions through incremental loads of the frame log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.operators.joins import Lookup
from stillwatch.operators.sampling import sample_entries
from stillwatch.operators.sessions import GAP, MAX_DURATION, capped_sessions
from stillwatch.runtime import materialize
from stillwatch.sources.store import DELETED, KeyedTable, AppendOnlyTable

_SESSION_KEY = ["camera_id", "start_time"]
_SESSION_DETAILS_EXPR = "struct(end_time, duration, events_processed, reason)"
_SESSIONS_SCHEMA = (
    "camera_id string, start_time timestamp, end_time timestamp, duration bigint, "
    "events_processed bigint, reason string, changed_week date"
)


class SessionLoader:
    """Maintains the ``samples`` (appended per load) and ``sessions`` tables in an output directory.

    A late-arriving frame can replace a sample, move a session's start and so shift later sessions.
    Each load therefore recomputes a camera's sessions from the earliest one its frames can affect,
    and writes only the changed rows. Older history is not read.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        gap: int = GAP,
        max_duration: int = MAX_DURATION,
    ):
        self.gap = gap
        self.max_duration = max_duration
        self._samples = AppendOnlyTable(spark, f"{output}/samples")
        self._sessions = KeyedTable(spark, f"{output}/sessions", _SESSION_KEY)

    def sessions(self) -> DataFrame:
        """Return the current sessions. ``changed_week`` is the last load that modified each one."""
        return self._sessions.read(schema=_SESSIONS_SCHEMA)

    def load(self, entries_df: DataFrame, week: date) -> None:
        """Load one week of log entries. Weeks must be loaded in order; committed weeks are skipped."""
        version = week.toordinal()
        committed_versions = self._sessions.versions()
        if version in committed_versions:
            return
        for last_started in self._samples.versions()[-1:]:
            if last_started > version or (
                last_started < version and last_started not in committed_versions
            ):
                raise ValueError(
                    f"cannot load {week} after starting on {date.fromordinal(last_started)}"
                )
        samples_df = self._samples.write(
            sample_entries(entries_df).drop("window_start"), version
        )
        stored_df = self.sessions()
        if committed_versions:
            samples_df, stored_df = self._open_to_change(samples_df, stored_df)
        changes_df = _diff_sessions(
            stored_df, capped_sessions(samples_df, self.gap, self.max_duration)
        )
        self._sessions.write(
            changes_df.withColumn("changed_week", F.lit(week)), version
        )

    def _open_to_change(
        self, new_samples_df: DataFrame, stored_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return each camera's samples and stored sessions from the earliest affected time onward."""
        min_new_seconds = (
            new_samples_df.agg(F.min(F.unix_seconds("ts"))).first()[0] or 0
        )
        lookback_start = F.timestamp_seconds(F.lit(min_new_seconds - self.max_duration))
        stored_df = stored_df.filter(F.col("start_time") >= lookback_start)
        samples_df = self._samples.read().filter(F.col("ts") >= lookback_start)

        first_new_df = new_samples_df.groupBy("camera_id").agg(
            F.min(F.unix_seconds("ts")).alias("first_new")
        )
        start = F.unix_seconds("start_time")
        end = F.unix_seconds("end_time")
        was_open = F.least(end + self.gap, start + self.max_duration) > F.col(
            "first_new"
        )
        # A camera has at most about one session per minute, so this join has no hot key.
        restarts_df = (
            first_new_df.join(stored_df, "camera_id", "left")
            .groupBy("camera_id")
            .agg(F.min(F.least("first_new", F.when(was_open, start))).alias("restart"))
        )
        restart_lookup = Lookup(materialize(restarts_df), "camera_id")
        recent_df = restart_lookup.join(samples_df).filter(
            "unix_seconds(ts) >= restart"
        )
        return sample_entries(recent_df), restart_lookup.join(stored_df).filter(
            start >= F.col("restart")
        )


def _diff_sessions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the upserts and deletes that turn the old sessions into the new ones."""
    before_df = old_df.selectExpr(*_SESSION_KEY, f"{_SESSION_DETAILS_EXPR} AS before")
    after_df = new_df.selectExpr(*_SESSION_KEY, f"{_SESSION_DETAILS_EXPR} AS after")
    changed_df = before_df.join(after_df, _SESSION_KEY, "full").filter(
        "before IS DISTINCT FROM after"
    )
    return changed_df.selectExpr(
        *_SESSION_KEY, "after.*", f"after IS NULL AS {DELETED}"
    )
