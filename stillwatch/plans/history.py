"""Plans that sample and sessionize the frame log using the producers' motion flags."""

from __future__ import annotations

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stillwatch.functions.times import week_start, utc_date
from stillwatch.jobs.loads import SessionLoader
from stillwatch.operators import metrics, sampling, sessions
from stillwatch.operators.descriptions import (
    describe_capped_sessions,
    describe_run_sessions,
)
from stillwatch.operators.ordered import with_running_sum
from stillwatch.runtime import materialize, resolve_output_folder
from stillwatch.sources.tables import read_table


def log_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest log entry per camera and second, the input to all session reports."""
    return sampling.sample_entries(read_table(spark, data_dir, "frame_log"))


def materialized_log_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize `log_samples` for jobs that read the samples more than once."""
    return materialize(log_samples(spark, data_dir).drop("window_start", "entry_id"))


def sample_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest frame and the distinct frame count per camera and second."""
    log_df = read_table(spark, data_dir, "frame_log").select(
        "camera_id", "ts", *sampling.ENTRY_TIEBREAKERS, "movement"
    )
    frame_count = F.count_distinct("ts", "frame_id").alias("frames")
    return sampling.sample_latest(
        log_df, sampling.ENTRY_TIEBREAKERS, summaries=[frame_count]
    ).select(
        "camera_id", "window_start", "ts", "frame_id", "entry_id", "movement", "frames"
    )


def capped_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions that close after 60 seconds without motion or 120 seconds after starting."""
    return sessions.capped_sessions(log_samples(spark, data_dir))


def run_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of unbroken motion, closed by a still frame or 30 seconds of silence."""
    return sessions.run_sessions(log_samples(spark, data_dir))


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions with a 60-second inactivity gap and no maximum duration."""
    return sessions.gap_sessions(log_samples(spark, data_dir))


def upsert_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the log incrementally by arrival week, upserting into a session table."""
    log_df = read_table(spark, data_dir, "frame_log")
    loader = SessionLoader(spark, resolve_output_folder(spark, output))
    for (monday,) in sorted(
        log_df.select(week_start(utc_date("arrived_at"))).distinct().collect()
    ):
        start = datetime.combine(monday, time.min, UTC)
        end = datetime.combine(monday + timedelta(days=6), time.max, UTC)
        loader.load(log_df.filter(F.col("arrived_at").between(start, end)), monday)
    return loader.sessions()


def session_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each motion sample with its capped and run sessions and its position in each."""
    session_samples_df = materialize(
        _attach_capped_and_run_sessions(spark, data_dir).drop("capped_size", "run_size")
    )
    # Run sessions are unbounded, so number their rows in blocks of one capped session each.
    numbered_df = with_running_sum(
        session_samples_df.repartition("capped_start", "camera_id"),
        "run_position",
        F.lit(1),
        keys=["camera_id", "run_start"],
        order=["ts"],
        block=F.col("capped_start"),
    )
    capped_window = Window.partitionBy("capped_start", "camera_id").orderBy("ts")
    return numbered_df.select(
        "camera_id",
        "ts",
        "frame_id",
        "capped_start",
        F.row_number().over(capped_window).cast("bigint").alias("capped_position"),
        "run_start",
        "run_position",
    )


def session_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each capped session breaks into runs of unbroken motion."""
    overlap_count = F.col("count")
    run_size = F.col("run_size")
    return (
        _attach_capped_and_run_sessions(spark, data_dir)
        .groupBy("camera_id", "capped_start", "capped_size", "run_start", "run_size")
        .count()
        .groupBy(
            "camera_id",
            F.col("capped_start").alias("start_time"),
            F.col("capped_size").alias("events_processed"),
        )
        .agg(
            F.count("*").alias("runs"),
            F.count_if(overlap_count == run_size).alias("contained_runs"),
            F.max(overlap_count).alias("largest_share"),
        )
        .withColumn("same", (F.col("runs") == 1) & (F.col("contained_runs") == 1))
    )


def _attach_capped_and_run_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    samples_df = materialized_log_samples(spark, data_dir)
    with_capped_df = sessions.attach_sessions(
        sampling.filter_moving_frames(samples_df).drop("movement"),
        sessions.capped_sessions(samples_df),
        capped_start="start_time",
        capped_size="events_processed",
    )
    return sessions.attach_sessions(
        with_capped_df,
        sessions.run_sessions(samples_df),
        run_start="start_time",
        run_size="events_processed",
    )


def session_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-session headline and description for every capped and run session."""
    samples_df = log_samples(spark, data_dir)
    capped_df = sessions.with_session_id(sessions.capped_sessions(samples_df), "capped")
    runs_df = sessions.with_session_id(sessions.run_sessions(samples_df), "run")
    descriptions_df = _union_by_rule(
        describe_capped_sessions(capped_df), describe_run_sessions(runs_df)
    )
    return descriptions_df.select(
        "rule", "camera_id", "start_time", "headline", "description"
    )


def session_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received samples, samples in closed sessions and closed sessions by rule and camera."""
    samples_df = materialized_log_samples(spark, data_dir)
    counters_df = _union_by_rule(
        metrics.session_counters(
            samples_df, sessions.capped_sessions(samples_df), ["camera_id"]
        ),
        metrics.session_counters(
            samples_df, sessions.run_sessions(samples_df), ["camera_id"]
        ),
    )
    return counters_df.select(
        "rule",
        "camera_id",
        "samples",
        "events_received",
        "events_processed",
        "sessions_processed",
        "inactivity_sessions",
    )


def duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session duration stats by rule, per camera and fleet-wide (null ``camera_id``)."""
    samples_df = log_samples(spark, data_dir)
    return _union_by_rule(
        metrics.duration_stats(sessions.capped_sessions(samples_df)),
        metrics.duration_stats(sessions.run_sessions(samples_df)),
    )


def _union_by_rule(capped_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    return capped_df.select(F.lit("capped").alias("rule"), "*").unionByName(
        runs_df.select(F.lit("run").alias("rule"), "*")
    )
