"""Downsample frames to the latest one per camera and time window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.times import period_start

CAMERA_KEYS = ("camera_id",)

# Per-table tiebreakers for frames with the same timestamp: a resent frame supersedes the original.
ENTRY_TIEBREAKERS = ("frame_id", "entry_id")
MESSAGE_TIEBREAKERS = ("frame_id", "partition_no", "log_offset")
IMAGE_TIEBREAKERS = ("frame_id", "image_id")


def with_event_time(frames: DataFrame, column: Column | str = "timestamp") -> DataFrame:
    """Add ``ts``, the event time, from epoch seconds rounded to the nearest microsecond."""
    seconds = F.col(column) if isinstance(column, str) else column
    return frames.withColumn(
        "ts", F.timestamp_seconds(seconds.try_cast("decimal(18,6)"))
    )


def assign_windows(frames: DataFrame, every: int = 1) -> DataFrame:
    """Add ``window_start`` for half-open, epoch-aligned tumbling windows of ``every`` seconds."""
    return frames.withColumn("window_start", period_start("ts", every))


def require_time_and_keys(frames: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop frames with a null ``ts`` or a null key.

    Filtering up front stops later joins from pushing their own null filters down to the scan, so
    branches that use the same samples keep identical plans and share one computation.
    """
    return frames.filter(" AND ".join(f"{name} IS NOT NULL" for name in ("ts", *keys)))


def sample_latest(
    frames: DataFrame,
    tiebreakers: Sequence[str] = ("frame_id",),
    every: int = 1,
    keys: Sequence[str] = CAMERA_KEYS,
    summaries: Sequence[Column] = (),
) -> DataFrame:
    """Keep each camera's latest frame in every window, and add ``window_start``.

    The latest frame has the greatest ``ts``, then the greatest ``tiebreakers``. Other frames are
    discarded and contribute only to the aggregates in ``summaries``. Frames with a null timestamp
    or key are ignored. All columns are shuffled, so select only the required ones first.

    Frames are partially aggregated before the shuffle, and the window is part of the shuffle key,
    so a high-volume camera is spread across the cluster. Streaming input requires a watermark on
    ``ts``. Each sample is then emitted once, after the watermark passes it, with ``window`` as
    the event-time column.
    """
    valid_frames = require_time_and_keys(frames, keys)
    if frames.isStreaming:
        windowed = valid_frames.withColumn("window", F.window("ts", f"{every} seconds"))
        samples = latest_per_group(windowed, ["window", *keys], tiebreakers, summaries)
        return samples.withColumn("window_start", F.col("window.start"))
    return latest_per_group(
        assign_windows(valid_frames, every),
        ["window_start", *keys],
        tiebreakers,
        summaries,
    )


def latest_per_group(
    frames: DataFrame,
    group_keys: Sequence[str],
    tiebreakers: Sequence[str],
    summaries: Sequence[Column] = (),
) -> DataFrame:
    """Return the row with the greatest ``ts`` in each group, breaking ties by ``tiebreakers``."""
    value_columns = [
        name for name in frames.columns if name not in (*group_keys, "ts", *tiebreakers)
    ]
    # Rebuild ts to drop its watermark metadata, as a stream may have only one event-time column.
    plain_ts = F.expr("timestamp_micros(unix_micros(ts)) AS ts")
    latest = F.max(F.struct(plain_ts, *tiebreakers, *value_columns)).alias("latest")
    return (
        frames.groupBy(*group_keys)
        .agg(latest, *summaries)
        .select("*", "latest.*")
        .drop("latest")
    )


def sample_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """Return the latest frame-log entry per camera and second, with its flag and ``columns``."""
    projected = entries.selectExpr(
        "camera_id", "ts", *ENTRY_TIEBREAKERS, "movement", *columns
    )
    return sample_latest(projected, ENTRY_TIEBREAKERS)


def filter_moving_frames(frames: DataFrame, flag: str = "movement") -> DataFrame:
    """Keep the frames where ``flag`` is true. A null flag is treated as no motion."""
    return frames.filter(F.col(flag))
