"""Producer health reports: restarts, dropped frames, outages, frozen feeds and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.functions.times import (
    HOUR,
    MINUTE,
    time_bucket,
    seconds_between,
    whole_seconds_between,
)
from stillwatch.operators.messages import sample_messages
from stillwatch.operators.ordered import collapse_runs, with_running_sum
from stillwatch.operators.sampling import CAMERA_KEYS
from stillwatch.operators.sessions import TIMEOUT
from stillwatch.plans.history import log_samples
from stillwatch.runtime import materialize
from stillwatch.sources.tables import read_table

MIN_FROZEN_SAMPLES = 5


def producer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split producer runs at frame counter resets and report lost frames and actual frame rate."""
    frames_df = (
        read_table(spark, data_dir, "frame_log")
        .filter("ts IS NOT NULL")
        .groupBy("camera_id", "ts", "frame_id")
        .agg(F.max("frame_rate").alias("declared_rate"))
    )
    runs_df = collapse_runs(
        frames_df,
        CAMERA_KEYS,
        fields=["frame_id"],
        continues=F.expr("current.frame_id > previous.frame_id"),
        totals={"declared_rate": F.max},
        block_seconds=10 * MINUTE,
    )
    numbered_df = with_running_sum(
        materialize(runs_df.drop("next")),
        "run_no",
        F.lit(1),
        CAMERA_KEYS,
        order=["first"],
        block=time_bucket("first.ts", HOUR),
    )
    return numbered_df.withColumn(
        "seconds", seconds_between("first.ts", "last.ts")
    ).selectExpr(
        "camera_id",
        "run_no",
        "first.ts AS start_time",
        "last.ts AS end_time",
        "first.frame_id AS first_frame_id",
        "last.frame_id AS last_frame_id",
        "length AS frames",
        "last.frame_id - first.frame_id + 1 - length AS lost_frames",
        "try_divide(length - 1, seconds) AS achieved_rate",
        "declared_rate",
    )


def camera_silences(
    spark: SparkSession, data_dir: str, timeout: int = TIMEOUT
) -> DataFrame:
    """Find gaps in each camera's samples that are long enough to trigger a session timeout."""
    runs_df = collapse_runs(
        log_samples(spark, data_dir),
        CAMERA_KEYS,
        fields=["frame_id", "movement"],
        continues=whole_seconds_between("previous.ts", "current.ts") < timeout,
        wanted=F.isnotnull("next"),
    )
    return runs_df.withColumn(
        "seconds", whole_seconds_between("last.ts", "next.ts")
    ).selectExpr(
        "camera_id",
        "last.ts AS silent_from",
        "next.ts AS silent_until",
        "seconds",
        "coalesce(last.movement, false) AS cut_motion",
        "next.frame_id <= last.frame_id AS restarted",
    )


def frozen_feeds(
    spark: SparkSession, data_dir: str, at_least: int = MIN_FROZEN_SAMPLES
) -> DataFrame:
    """Find intervals where a camera sent identical images, causing missed or false motion."""
    messages_df = read_table(spark, data_dir, "frame_messages")
    runs_df = collapse_runs(
        sample_messages(messages_df, "sha2(payload, 256) AS digest"),
        CAMERA_KEYS,
        fields=["digest"],
        continues=F.expr("previous.digest = current.digest"),
        wanted=F.col("length") >= at_least,
    )
    return runs_df.selectExpr(
        "camera_id",
        "first.ts AS start_time",
        "last.ts AS end_time",
        "length AS samples",
        "first.digest AS payload_sha256",
    )
