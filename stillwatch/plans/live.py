"""Streaming jobs that replay a stored table to completion and return the final output table.

For jobs with a watermark, the delay is set high enough that no input row is dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.operators.messages import decode_messages, with_unvalidated_event_time
from stillwatch.runtime import resolve_output_folder
from stillwatch.sources.tables import read_table
from stillwatch.streaming import fleet, images, late, monitor, sessions, topic
from stillwatch.streaming.job import LiveJob
from stillwatch.streaming.replay import Replay


def stream_topic_capped_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize streamed messages by motion flag, emitting capped sessions as they close."""
    return _replay_topic(spark, data_dir, output, topic.flag_sessions_job)


def stream_topic_pixel_run_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize streamed messages by detected motion, emitting run sessions as motion stops."""
    backgrounds_df = read_table(spark, data_dir, "backgrounds")
    build_job = partial(topic.detector_sessions_job, backgrounds=backgrounds_df)
    return _replay_topic(spark, data_dir, output, build_job)


def stream_topic_live_counters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the flag-based job's counters per camera, plus totals under a null camera ID."""
    job = _replay(spark, data_dir, output, "frame_messages", monitor.counters_job)
    return job.table("counters")


def stream_frame_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic into a deduplicated frame archive and return the archived frames."""
    job = _replay(spark, data_dir, output, "frame_messages", topic.archive_job)
    return job.table("archive").selectExpr(
        *(
            "camera_id",
            "ts",
            "frame_id",
            "frame_date",
            "copies",
            "frame_rate",
            "movement",
        ),
        "sha2(payload, 256) AS payload_sha256",
    )


def stream_publish_video_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish videos to the topic as they arrive and summarize the messages per video."""
    job = _replay(spark, data_dir, output, "videos", topic.publish_job)
    message_stats_df = (
        decode_messages(job.table("topic"), "flag")
        .groupBy("video_id")
        .agg(
            F.count("*").alias("messages"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    videos_df = job.table("videos").select("video_id", "camera_id", "status")
    return videos_df.join(message_stats_df, "video_id", "left").fillna(0, "messages")


def stream_detect_motion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect motion in each image against its stored background, or record why it was skipped."""
    build_job = partial(
        images.verdicts_job, backgrounds=read_table(spark, data_dir, "backgrounds")
    )
    return _replay(spark, data_dir, output, "frame_images", build_job).table("verdicts")


def stream_sample_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the latest frame per camera and one-second window, once the window closes."""
    columns = ("camera_id", "window_start", "ts", "frame_id", "entry_id", "movement")
    return _replay_log_to_table(
        spark, data_dir, output, "samples", lambda df: df.select(*columns)
    )


def stream_capped_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append capped sessions as they time out, allowing for late frames."""
    return _replay_log_to_table(
        spark, data_dir, output, "sessions", sessions.capped_sessions
    )


def stream_run_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append sessions of unbroken motion as the motion stops or the camera falls silent."""
    return _replay_log_to_table(
        spark, data_dir, output, "sessions", sessions.run_sessions
    )


def stream_gap_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append gap-based sessions after 60 seconds without motion."""
    return _replay_log_to_table(
        spark, data_dir, output, "sessions", sessions.gap_sessions
    )


def stream_motion_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append an alert whenever a capped session opens, without waiting for it to close."""
    return _replay_log_to_table(
        spark, data_dir, output, "alerts", sessions.motion_alerts
    )


def stream_camera_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each camera's latest frame, open session and expected session close time."""
    return _replay_log(spark, data_dir, output, fleet.status_job).table("status")


def stream_session_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain fleet-wide hourly counters and duration statistics for closed sessions."""
    return _replay_log(spark, data_dir, output, fleet.session_metrics_job).table(
        "metrics"
    )


def stream_site_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append per-site motion counts over a five-minute window that slides every minute."""
    build_job = partial(
        fleet.site_activity_job, cameras=read_table(spark, data_dir, "cameras")
    )
    return _replay_log(spark, data_dir, output, build_job).table("activity")


def stream_confirmed_motion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the moving samples that a neighbouring camera confirms within five seconds."""
    build_job = partial(
        fleet.confirmed_motion_job, cameras=read_table(spark, data_dir, "cameras")
    )
    return _replay_log(spark, data_dir, output, build_job).table("confirmed")


def stream_late_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route entries older than their camera's latest event-time second to a late-data table."""
    job = _replay(spark, data_dir, output, "frame_log", late.late_frames_job)
    return job.table("late").select(
        "entry_id", "camera_id", "ts", "movement", "seconds_behind"
    )


def stream_on_time_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append capped sessions with zero allowed lateness and report the dropped entry count."""
    job = _replay(spark, data_dir, output, "frame_log", late.on_time_sessions_job)
    late.report_dropped(job)
    return job.table("sessions")


def _replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    table: str,
    build_job: Callable,
) -> LiveJob:
    replay = Replay(spark, data_dir, table)
    return replay.run(
        build_job(replay.stream, output=resolve_output_folder(spark, output))
    )


def _replay_topic(
    spark: SparkSession, data_dir: str, output: str | None, build_job: Callable
) -> DataFrame:
    replay = Replay(spark, data_dir, "frame_messages")
    output = resolve_output_folder(spark, output)
    lateness = replay.lateness(with_unvalidated_event_time(replay.rows))
    job = replay.run(build_job(replay.stream, output=output, lateness=lateness))
    topic.report_sessions(job)
    return job.table("sessions")


def _replay_log(
    spark: SparkSession, data_dir: str, output: str | None, build_job: Callable
) -> LiveJob:
    replay = Replay(spark, data_dir, "frame_log")
    output = resolve_output_folder(spark, output)
    return replay.run(
        build_job(replay.stream, output=output, lateness=replay.lateness())
    )


def _replay_log_to_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    table: str,
    operator: Callable,
) -> DataFrame:
    build_job = partial(fleet.appending_job, table=table, operator=operator)
    return _replay_log(spark, data_dir, output, build_job).table(table)
