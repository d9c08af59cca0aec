"""Reports for tuning the sampling interval, session limits, threshold, quality and lateness."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stillwatch.functions.columns import explode_literals
from stillwatch.functions.times import HOUR, time_bucket
from stillwatch.operators.capping import build_capped_sessions, collect_seconds_by_block
from stillwatch.operators.detection import (
    build_background_lookup,
    flag_motion,
    judge_frames,
)
from stillwatch.operators.frames import (
    IMAGE_COLUMNS,
    compress_frames,
    decode_frames,
    measure_frames,
)
from stillwatch.operators.lateness import with_max_event_second
from stillwatch.operators.messages import sample_messages, with_camera_key
from stillwatch.operators.sampling import (
    CAMERA_KEYS,
    ENTRY_TIEBREAKERS,
    filter_moving_frames,
    sample_latest,
)
from stillwatch.plans.archive import matched_images
from stillwatch.plans.history import log_samples
from stillwatch.sources.tables import read_table

SAMPLING_INTERVALS = (1, 2, 5, 10)
SESSION_GAPS = (30, 60, 90)
MAX_DURATIONS = (120, 300)
THRESHOLDS = (10, 15, 20, 25, 30, 40, 50)
JPEG_QUALITIES = (25, 50, 75, 95)
LATENESS_ALLOWANCES = (0, 1, 5, 30, 300, 3600)


def sampling_loss(
    spark: SparkSession, data_dir: str, intervals: Sequence[int] = SAMPLING_INTERVALS
) -> DataFrame:
    """Compute the share of windows with flagged motion whose latest frame is still, by interval."""
    entries_df = read_table(spark, data_dir, "frame_log").selectExpr(
        "camera_id", "ts", *ENTRY_TIEBREAKERS, "coalesce(movement, false) AS moving"
    )
    # Pre-aggregate per second and derive longer windows from that, so frames are scanned once.
    per_second_df = sample_latest(
        entries_df, ENTRY_TIEBREAKERS, summaries=[F.max("moving").alias("any_moving")]
    )
    # The bucket size is a multiple of every interval, so one sort per bucket covers all of them.
    bucket_window = Window.partitionBy(
        time_bucket("ts", math.lcm(HOUR, *intervals)), *CAMERA_KEYS
    )
    bucket_window = bucket_window.orderBy("ts")
    event_second = F.unix_seconds("ts")
    motion_second = F.when(F.col("any_moving"), event_second)
    window_cols = {
        "next_second": F.lead(event_second).over(bucket_window),
        "motion_before": F.max(motion_second).over(
            bucket_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    return (
        per_second_df.withColumns(window_cols)
        .withColumn("interval_seconds", explode_literals(intervals))
        .withColumn("start", event_second - F.pmod(event_second, "interval_seconds"))
        .withColumn(
            "kept", F.expr("coalesce(next_second >= start + interval_seconds, true)")
        )
        .groupBy("camera_id", "interval_seconds")
        .agg(
            F.expr("count_if(kept) AS windows"),
            F.expr(
                "count_if(any_moving AND nvl(motion_before < start, true)) AS motion_windows"
            ),
            F.expr("count_if(kept AND moving) AS kept_windows"),
        )
        .withColumn(
            "loss_share", F.expr("1 - try_divide(kept_windows, motion_windows)")
        )
    )


def session_limit_sweep(
    spark: SparkSession,
    data_dir: str,
    gaps: Sequence[int] = SESSION_GAPS,
    limits: Sequence[int] = MAX_DURATIONS,
) -> DataFrame:
    """Summarize capped sessions per camera for each inactivity gap and maximum duration pair."""
    group_keys = ("camera_id", "gap_seconds", "limit_seconds")
    blocks_df = (
        collect_seconds_by_block(
            filter_moving_frames(log_samples(spark, data_dir)), CAMERA_KEYS
        )
        .withColumn("gap_seconds", explode_literals(gaps))
        .withColumn("limit_seconds", explode_literals(limits))
    )
    return (
        build_capped_sessions(blocks_df, group_keys, "gap_seconds", "limit_seconds")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("sessions"),
            F.expr("count_if(first + limit_seconds < last + gap_seconds) AS capped"),
            F.expr("sum(last - first) AS total_duration"),
            F.expr("max(last - first) AS longest_duration"),
        )
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Count false positives and negatives against manual labels, by camera and diff threshold."""
    # The maximum difference determines the result at every threshold, so smooth each image once.
    max_diffs_df = measure_frames(matched_images(spark, data_dir), "diff_max")
    return (
        max_diffs_df.select("image_id", "camera_id", "diff_max")
        .join(read_table(spark, data_dir, "frame_labels"), "image_id", "left")
        .withColumn("threshold", explode_literals(thresholds))
        .selectExpr(
            "*",
            "diff_max > threshold AS moves",
            "seen IN ('person', 'vehicle') AS busy",
        )
        .groupBy("camera_id", "threshold")
        .agg(
            F.count("*").alias("images"),
            F.expr("count_if(moves) AS moving"),
            F.expr("count_if(busy OR seen = 'nothing') AS labelled"),
            F.expr("count_if(moves AND seen = 'nothing') AS false_alarms"),
            F.expr("count_if(NOT moves AND busy) AS misses"),
        )
    )


def jpeg_quality_sweep(
    spark: SparkSession, data_dir: str, qualities: Sequence[int] = JPEG_QUALITIES
) -> DataFrame:
    """Compare raw and compressed sizes and count changed detection results per JPEG quality."""
    baseline_df = flag_motion(matched_images(spark, data_dir)).selectExpr(
        *IMAGE_COLUMNS,
        "background",
        "movement AS moved",
        "octet_length(pixels) AS raw_bytes",
    )
    trials_df = baseline_df.withColumn("quality", explode_literals(qualities))
    return (
        flag_motion(decode_frames(compress_frames(trials_df, F.col("quality"))))
        .groupBy("quality")
        .agg(
            F.count("*").alias("images"),
            F.sum("raw_bytes").alias("raw_bytes"),
            F.sum(F.octet_length("payload")).alias("jpeg_bytes"),
            F.expr("count_if(moved AND NOT movement) AS lost_motion"),
            F.expr("count_if(movement AND NOT moved) AS false_motion"),
        )
    )


def flag_detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-camera confusion matrix of reported motion flags against detector results."""
    records_df = read_table(spark, data_dir, "frame_messages")
    lookup_df = build_background_lookup(
        read_table(spark, data_dir, "backgrounds"), with_camera_key(records_df)
    )
    detections_df = judge_frames(
        sample_messages(records_df, "movement AS flag", "payload"), lookup_df
    )
    conditions = {
        "skipped": "movement IS NULL",
        "unflagged": "movement IS NOT NULL AND flag IS NULL",
        "both_moving": "flag AND movement",
        "flag_only": "flag AND NOT movement",
        "detector_only": "NOT flag AND movement",
        "both_still": "NOT flag AND NOT movement",
    }
    count_cols = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    return detections_df.groupBy("camera_id").agg(*count_cols)


def lateness_profile(
    spark: SparkSession, data_dir: str, allowances: Sequence[int] = LATENESS_ALLOWANCES
) -> DataFrame:
    """Count the entries a streaming job would drop, by camera and allowed lateness in seconds."""
    return (
        with_max_event_second(read_table(spark, data_dir, "frame_log"))
        .withColumn("allowance_seconds", explode_literals(allowances))
        .withColumn(
            "late", F.expr("newest_second - unix_seconds(ts) > allowance_seconds")
        )
        .groupBy("camera_id", "allowance_seconds")
        .agg(
            F.count("*").alias("entries"),
            F.expr("count_if(late) AS dropped"),
            F.expr("count_if(late AND movement) AS dropped_moving"),
        )
    )
