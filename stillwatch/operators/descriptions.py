"""Format log messages for frames and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.text import format_plain_decimal
from stillwatch.functions.times import epoch_seconds
from stillwatch.operators.sessions import GAP, INACTIVITY, MAX_DURATION, TIMEOUT

# Log message templates.
FRAME_DESCRIPTION_FORMAT = "Received Frame %d (fps=%s) at %s with shape (%d,)"
INACTIVITY_HEADLINE = "End session since no movement detected for {} seconds."
MAX_DURATION_HEADLINE = "End session since max duration of {} reached."
STOPPED_HEADLINE = "End session since movement stopped."
DETAILS_PREFIX = " Here are the details: "


def describe_frames(frames: DataFrame) -> DataFrame:
    """Add ``description``: a decoded message's frame ID, rate, raw timestamp and payload size."""
    frame_rate = format_plain_decimal("frame_rate")
    timestamp = format_plain_decimal("timestamp")
    description = F.format_string(
        FRAME_DESCRIPTION_FORMAT, "frame_id", frame_rate, timestamp, "payload_bytes"
    )
    return frames.withColumn("description", description)


def describe_capped_sessions(
    sessions: DataFrame, gap: int = GAP, max_duration: int = MAX_DURATION
) -> DataFrame:
    """Add ``headline`` and ``description`` to capped sessions that have a ``session_id``."""
    minutes, seconds = divmod(max_duration, 60)
    duration_text = (
        f"{minutes} minutes"
        if minutes > 1 and not seconds
        else f"{max_duration} seconds"
    )
    return _describe_sessions(
        sessions, gap, MAX_DURATION_HEADLINE.format(duration_text), ["reason"]
    )


def describe_run_sessions(sessions: DataFrame, timeout: int = TIMEOUT) -> DataFrame:
    """Add ``headline`` and ``description`` to run sessions that have a ``session_id``."""
    return _describe_sessions(sessions, timeout, STOPPED_HEADLINE, [])


def _describe_sessions(
    sessions: DataFrame,
    inactivity_seconds: int,
    default_headline: str,
    extra_columns: list[str],
) -> DataFrame:
    headline = F.when(
        F.col("reason") == INACTIVITY, INACTIVITY_HEADLINE.format(inactivity_seconds)
    )
    details = F.struct(
        "session_id",
        epoch_seconds("start_time").alias("start_time"),
        epoch_seconds("end_time").alias("end_time"),
        "duration",
        "events_processed",
        *extra_columns,
    )
    return sessions.withColumn(
        "headline", headline.otherwise(default_headline)
    ).withColumn(
        "description", F.concat("headline", F.lit(DETAILS_PREFIX), F.to_json(details))
    )
