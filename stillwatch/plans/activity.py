"""Motion activity reports by camera, site and neighbouring cameras."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stillwatch.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    time_bucket,
    time_buckets_between,
    utc_date,
)
from stillwatch.operators import neighbours, sessions
from stillwatch.operators.joins import Lookup
from stillwatch.operators.metrics import count_capped
from stillwatch.operators.quantiles import exact_quantiles
from stillwatch.plans import history
from stillwatch.runtime import materialize
from stillwatch.sources.tables import read_table

LONGEST_PER_SITE = 3
OUTLIER_MIN_SESSIONS = 8
OUTLIER_IQR_MULTIPLIER = 3


def hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each hour that each camera spent in a gap session."""
    samples_df = history.log_samples(spark, data_dir)
    sample_hours_df = samples_df.select(
        "camera_id", time_bucket("ts", HOUR).alias("hour"), "ts"
    )
    session_hours_df = _explode_by_hour(sessions.gap_sessions(samples_df)).selectExpr(
        "camera_id",
        "hour",
        "until - since AS seconds",
        "since = unix_seconds(start_time) AS opens",
    )
    return (
        sample_hours_df.unionByName(session_hours_df, allowMissingColumns=True)
        .groupBy(
            "camera_id", F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start")
        )
        .agg(
            F.count("ts").alias("samples"),
            F.expr("coalesce(sum(seconds), 0) AS motion_seconds"),
            F.count_if("opens").alias("sessions_started"),
        )
        .withColumn("occupancy", F.col("motion_seconds") / HOUR)
    )


def _explode_by_hour(df: DataFrame) -> DataFrame:
    """Explode sessions into one row per ``hour``, covering epoch seconds ``[since, until)``."""
    hourly_df = df.withColumn(
        "hour", F.explode(time_buckets_between("start_time", "end_time", HOUR))
    )
    return hourly_df.selectExpr(
        "*",
        f"greatest(unix_seconds(start_time), hour * {HOUR}) AS since",
        f"least(unix_seconds(end_time) + 1, (hour + 1) * {HOUR}) AS until",
    )


def _site_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    cameras_df, log_df = (
        read_table(spark, data_dir, name) for name in ("cameras", "frame_log")
    )
    return neighbours.site_lookup(cameras_df, traffic=log_df)


def site_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up capped sessions by camera and day, by site and day, by site and overall."""
    daily_df = (
        history.capped_sessions(spark, data_dir)
        .groupBy("camera_id", utc_date("start_time").alias("session_date"))
        .agg(
            F.count("*").alias("sessions"),
            count_capped(),
            F.sum("duration").alias("total_duration"),
            F.sum("events_processed").alias("events_processed"),
        )
    )
    sites_df = read_table(spark, data_dir, "cameras").select("camera_id", "site_id")
    grain_expr = "decode(grouping_id(), 0, 'camera_day', 1, 'site_day', 3, 'site', 'all') AS grain"
    rollup_df = (
        daily_df.join(sites_df, "camera_id", "left")
        .rollup("site_id", "session_date", "camera_id")
        .agg(
            F.expr(grain_expr),
            F.sum("sessions").alias("sessions"),
            F.sum("capped").alias("capped"),
            F.count_distinct("camera_id").alias("active_cameras"),
            F.sum("total_duration").alias("total_duration"),
            F.sum("events_processed").alias("events_processed"),
        )
    )
    return rollup_df.selectExpr("grain", "* EXCEPT (grain)")


def longest_sessions(
    spark: SparkSession, data_dir: str, per_site: int = LONGEST_PER_SITE
) -> DataFrame:
    """The longest stretches of unbroken motion at each site."""
    runs_df = _site_lookup(spark, data_dir).join(history.run_sessions(spark, data_dir))
    window = Window.partitionBy("site_id").orderBy(
        F.desc("duration"), "start_time", "camera_id"
    )
    # Spark applies this limit in each task before the shuffle, so large sites do not cause skew.
    top_df = runs_df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= per_site
    )
    place_names_df = read_table(spark, data_dir, "cameras").select(
        "camera_id", "place_name"
    )
    return top_df.join(place_names_df, "camera_id").select(
        "site_id",
        "place",
        "camera_id",
        "place_name",
        "start_time",
        "duration",
        "events_processed",
        "reason",
    )


def site_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's peak capped-session concurrency, peak time and overlap duration."""
    capped_df = history.capped_sessions(spark, data_dir).select(
        "camera_id", "start_time", "end_time"
    )
    site_sessions_df = materialize(_site_lookup(spark, data_dir).join(capped_df))
    # Split sessions at hour boundaries so each (site, hour) has its own running sum from zero.
    deltas_df = (
        _explode_by_hour(site_sessions_df)
        .selectExpr(
            "site_id", "hour", "stack(2, since, 1, until, -1) AS (second, step)"
        )
        .groupBy("site_id", "hour", "second")
        .agg(F.sum("step").alias("step"))
    )
    window = Window.partitionBy("site_id", "hour").orderBy("second")
    concurrency_df = deltas_df.withColumns(
        {
            "cameras": F.sum("step").over(window),
            "seconds": F.lead("second").over(window) - F.col("second"),
        }
    )
    peaks_df = concurrency_df.groupBy("site_id").agg(
        F.max("cameras").alias("peak_cameras"),
        F.expr(
            "timestamp_seconds(max_by(second, struct(cameras, -second))) AS peak_at"
        ),
        F.expr("sum(if(cameras >= 1, seconds, 0)) AS motion_seconds"),
        F.expr("sum(if(cameras >= 2, seconds, 0)) AS shared_seconds"),
    )
    active_df = site_sessions_df.groupBy("site_id").agg(
        F.count_distinct("camera_id").alias("active_cameras")
    )
    return active_df.join(peaks_df, "site_id")


def camera_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often and how soon motion at a camera is followed by motion at a neighbour."""
    starts_df = materialize(
        history.run_sessions(spark, data_dir).select("camera_id", "start_time")
    )
    return neighbours.compute_handoffs(
        starts_df, read_table(spark, data_dir, "cameras")
    )


def motion_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transitively overlapping gap sessions of neighbouring cameras into incidents."""
    sessions_df = history.gap_sessions(spark, data_dir)
    return neighbours.assign_incidents(
        sessions_df, read_table(spark, data_dir, "cameras")
    )


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find run sessions that are duration outliers for their camera, e.g. a jam or a breakdown.

    The outlier threshold (``fence``) is Q3 + 3 * IQR.
    """
    duration_micros = micros_between("start_time", "end_time").alias("micros")
    runs_df = history.run_sessions(spark, data_dir).select(
        "camera_id", "start_time", duration_micros
    )
    runs_df = materialize(runs_df)
    thresholds_df = (
        exact_quantiles(
            runs_df, "camera_id", "micros", bucket_width=MICROS_PER_SECOND, q1=25, q3=75
        )
        .filter(F.col("size") >= OUTLIER_MIN_SESSIONS)
        .selectExpr(
            "camera_id",
            "q1",
            "q3",
            f"q3 + {OUTLIER_IQR_MULTIPLIER} * (q3 - q1) AS fence",
        )
    )
    outliers_df = (
        Lookup(materialize(thresholds_df), "camera_id")
        .join(runs_df)
        .filter("micros > fence")
    )
    outliers_df = outliers_df.withColumnRenamed("micros", "duration")
    return outliers_df.withColumns(
        {c: F.col(c) / MICROS_PER_SECOND for c in ("duration", "q1", "q3", "fence")}
    )
