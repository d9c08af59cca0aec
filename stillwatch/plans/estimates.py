"""Approximate fleet-wide metrics computed with bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from stillwatch.functions.times import micros_between, week_start, utc_date
from stillwatch.plans.history import run_sessions
from stillwatch.sources.tables import read_table

# A quantile's rank error is at most 0.1% of the group size.
QUANTILE_ACCURACY = 1_000

# Distinct counts are exact up to 2 ** 14, and beyond that have a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14


def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate run session duration percentiles per day and overall (null ``session_date``)."""
    runs_df = run_sessions(spark, data_dir).withColumn(
        "session_date", utc_date("start_time")
    )
    quantiles_df = _aggregate_quantiles(
        runs_df.rollup("session_date"), "duration", percentiles
    )
    return quantiles_df.selectExpr(
        "session_date", "percent", "size AS sessions", "duration"
    )


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate delivery delay percentiles per camera. A negative delay indicates clock skew."""
    delays_df = (
        read_table(spark, data_dir, "frame_log")
        .filter("ts IS NOT NULL")
        .withColumn("delay_micros", micros_between("ts", "arrived_at"))
    )
    quantiles_df = _aggregate_quantiles(
        delays_df.groupBy("camera_id"), "delay_micros", percentiles
    )
    return quantiles_df.selectExpr(
        "camera_id", "percent", "size AS deliveries", "delay_micros"
    )


def _aggregate_quantiles(
    grouped: GroupedData, column: str, percentiles: Sequence[int]
) -> DataFrame:
    quantiles = F.percentile_approx(
        column, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    pairs = F.arrays_zip(
        F.lit(list(percentiles)).alias("percent"), F.col("values").alias(column)
    )
    return grouped.agg(F.count("*").alias("size"), quantiles.alias("values")).select(
        "*", F.inline(pairs)
    )


def approx_active_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cameras, cameras with motion and frames by day, by week and overall.

    Daily sketches are built in one pass over the log and merged for longer periods. A theta sketch
    keeps the smallest hashes, so duplicates and row order do not affect the estimates.
    """
    hash_exprs = {
        "active_cameras": "xxhash64(camera_id)",
        "moving_cameras": "if(movement, xxhash64(camera_id), NULL)",
        "frames": "xxhash64(camera_id, ts, frame_id)",
    }
    sketches = (
        F.theta_sketch_agg(F.expr(hash_expr), SKETCH_SIZE_LOG2).alias(name)
        for name, hash_expr in hash_exprs.items()
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_SIZE_LOG2)).alias(name)
        for name in hash_exprs
    )
    periods_expr = (
        "stack(3, 'day', day, 'week', monday, 'all', NULL) AS (grain, period_start)"
    )
    return (
        read_table(spark, data_dir, "frame_log")
        .filter("ts IS NOT NULL")
        .groupBy(utc_date("ts").alias("day"))
        .agg(F.count("*").alias("deliveries"), *sketches)
        .withColumn("monday", week_start("day"))
        .selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(F.sum("deliveries").alias("deliveries"), *estimates)
    )
