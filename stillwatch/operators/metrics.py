"""Counters and duration statistics for session jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.operators.sessions import INACTIVITY, MAX_DURATION_REACHED


def duration_aggregates() -> list[Column]:
    """Return the sum, min, max and mean of session durations, each floored to seconds first."""
    seconds = F.floor("duration")
    return [
        F.sum(seconds).alias("duration_sum"),
        F.min(seconds).alias("duration_min"),
        F.max(seconds).alias("duration_max"),
        F.avg(seconds).alias("duration_mean"),
    ]


def closed_session_counters() -> list[Column]:
    """Return counts and `duration_aggregates` for rows with a non-null duration."""
    is_inactive = F.col("duration").isNotNull() & (F.col("reason") == INACTIVITY)
    return [
        F.coalesce(F.sum("events_processed"), F.lit(0)).alias("events_processed"),
        F.count("duration").alias("sessions_processed"),
        F.count_if(is_inactive).alias("inactivity_sessions"),
        F.count("duration").alias("duration_count"),
        *duration_aggregates(),
    ]


def count_capped() -> Column:
    return F.count_if(F.col("reason") == MAX_DURATION_REACHED).alias("capped")


def duration_stats(sessions: DataFrame, key: str = "camera_id") -> DataFrame:
    """Compute duration statistics per key, plus a grand total row with a null key."""
    return sessions.rollup(key).agg(
        F.count("*").alias("sessions"), *duration_aggregates()
    )


def session_counters(
    samples: DataFrame,
    sessions: DataFrame,
    keys: Sequence[str] = (),
    flag: str = "movement",
) -> DataFrame:
    """Compute a session job's input and output counters, per key or as a single global row.

    ``events_received`` counts samples with motion and ``events_processed`` the samples in closed
    sessions. They are counted independently, and differ by the number of samples in open sessions.
    """
    received = samples.select(*keys, F.coalesce(flag, F.lit(False)).alias("moving"))
    closed = sessions.select(*keys, "events_processed", "duration", "reason")
    return (
        received.unionByName(closed, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count("moving").alias("samples"),
            F.count_if("moving").alias("events_received"),
            *closed_session_counters(),
        )
    )
