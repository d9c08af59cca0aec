"""Streaming jobs over frame-log entries, which include the motion flag set by the sender.

Entries that exceed a job's allowed ``lateness`` are written to its ``late`` table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stillwatch.functions.times import HOUR, period_start
from stillwatch.operators.metrics import count_capped, duration_aggregates
from stillwatch.operators.neighbours import (
    join_pairs_by_bucket,
    neighbour_pairs,
    site_lookup,
)
from stillwatch.operators.sampling import (
    CAMERA_KEYS,
    filter_moving_frames,
    sample_entries,
)
from stillwatch.sources.store import KeyedTable
from stillwatch.streaming import sessions
from stillwatch.streaming.counters import add_to_counters
from stillwatch.streaming.intake import ingest_stream
from stillwatch.streaming.job import LiveJob
from stillwatch.streaming.late import ENTRIES_SCHEMA

CONFIRM_SECONDS = 5

_CONFIRM_BLOCK_SECONDS = 30


def _create_job_and_samples(
    entries: DataFrame, output: str, lateness: int
) -> tuple[LiveJob, DataFrame]:
    job = LiveJob(entries.sparkSession, output)
    projected = entries.select(*StructType.fromDDL(ENTRIES_SCHEMA).names)
    return job, sample_entries(
        ingest_stream(job, projected, lambda batch: batch, ENTRIES_SCHEMA, lateness)
    )


def appending_job(
    entries: DataFrame,
    output: str,
    table: str,
    operator: Callable[[DataFrame], DataFrame],
    lateness: int = 0,
) -> LiveJob:
    """Apply an operator (e.g. from `sessions`) to finalized samples and append to ``table``."""
    job, samples = _create_job_and_samples(entries, output, lateness)
    job.append_to(table, operator(samples))
    return job


def status_job(entries: DataFrame, output: str, lateness: int = 0) -> LiveJob:
    """Upsert each camera's latest sample and open session into ``status``."""
    job, samples = _create_job_and_samples(entries, output, lateness)
    status_table = KeyedTable(job.spark, job.path("status"), CAMERA_KEYS)
    job.for_each_batch("status", sessions.camera_status(samples), status_table.write)
    return job


def session_metrics_job(entries: DataFrame, output: str, lateness: int = 0) -> LiveJob:
    """Maintain hourly aggregates of capped sessions in ``metrics``, grouped by end time."""
    job, samples = _create_job_and_samples(entries, output, lateness)
    metrics_table = KeyedTable(job.spark, job.path("metrics"), ["hour_start"])

    def upsert_metrics(closed_sessions: DataFrame, batch_id: int) -> None:
        increments = closed_sessions.groupBy(
            period_start("end_time", HOUR).alias("hour_start")
        ).agg(
            F.count("*").alias("sessions_processed"),
            count_capped(),
            F.sum("events_processed").alias("events_processed"),
            *duration_aggregates(),
        )
        add_to_counters(metrics_table, increments, batch_id)

    job.for_each_batch("metrics", sessions.capped_sessions(samples), upsert_metrics)
    return job


def site_activity_job(
    entries: DataFrame,
    cameras: DataFrame,
    output: str,
    lateness: int = 0,
    length: str = "5 minutes",
    every: str = "1 minute",
) -> LiveJob:
    """Append sliding-window counts of samples, moving samples and moving cameras per site."""
    job, samples = _create_job_and_samples(entries, output, lateness)
    sites = site_lookup(cameras)
    activity_table = job.log("activity")
    camera_counts = samples.groupBy(F.window("window", length, every), "camera_id").agg(
        F.count("*").alias("samples"), F.count_if("movement").alias("moving")
    )

    # A window closes for all cameras in the same micro-batch, so the site rollup is stateless.
    def append_activity(closed_windows: DataFrame, batch_id: int) -> None:
        site_totals = (
            sites.join(closed_windows.withColumn("window_start", F.col("window.start")))
            .groupBy("site_id", "window_start")
            .agg(
                F.sum("samples").alias("samples"),
                F.sum("moving").alias("moving_samples"),
                F.expr("count_if(moving > 0) AS moving_cameras"),
            )
        )
        activity_table.write(site_totals, batch_id)

    job.for_each_batch("activity", camera_counts, append_activity)
    return job


def confirmed_motion_job(
    entries: DataFrame,
    cameras: DataFrame,
    output: str,
    lateness: int = 0,
    within: int = CONFIRM_SECONDS,
) -> LiveJob:
    """Append moving samples to ``confirmed`` if a neighbour saw motion at about the same time.

    Each camera's moving samples are collected into short windows padded by ``within`` seconds on
    both sides. A window closes for all cameras in the same micro-batch, so a batch join finds
    every confirmation for the samples in its unpadded range.
    """
    job, samples = _create_job_and_samples(entries, output, lateness)
    pairs = neighbour_pairs(cameras)
    confirmed_table = job.log("confirmed")
    block_seconds = _CONFIRM_BLOCK_SECONDS
    windows = (
        filter_moving_frames(samples)
        .groupBy(
            F.window(
                "window",
                f"{block_seconds + 2 * within} seconds",
                f"{block_seconds} seconds",
            ),
            *CAMERA_KEYS,
        )
        .agg(
            F.expr(
                "collect_list(struct(ts, frame_id, unix_seconds(ts) AS s)) AS samples"
            )
        )
        .selectExpr(
            "camera_id", f"unix_seconds(window.start) + {within} AS bucket", "samples"
        )
    )
    nearest_offset_cases = " ".join(
        f"WHEN array_contains(seen, s - {offset}) OR array_contains(seen, s + {offset}) THEN {offset}L"
        for offset in range(within + 1)
    )

    def append_confirmations(closed_windows: DataFrame, batch_id: int) -> None:
        confirmations = (
            join_pairs_by_bucket(closed_windows, pairs)
            .selectExpr("camera_id", "bucket", "other.samples.s AS seen", "own.samples")
            .selectExpr("camera_id", "bucket", "seen", "inline(samples)")
            .filter(f"s >= bucket AND s < bucket + {block_seconds}")
            .withColumn("apart", F.expr(f"CASE {nearest_offset_cases} END"))
            .groupBy("camera_id", "ts", "frame_id")
            .agg(
                F.count("apart").alias("confirming_cameras"),
                F.min("apart").alias("nearest_seconds"),
            )
        )
        confirmed_table.write(confirmations.filter("confirming_cameras > 0"), batch_id)

    job.for_each_batch("confirmed", windows, append_confirmations)
    return job
