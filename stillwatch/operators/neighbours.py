"""Correlate motion across cameras that share a site or have adjacent views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    time_bucket,
    time_buckets_between,
)
from stillwatch.operators.components import with_node_id, with_component
from stillwatch.operators.joins import Lookup
from stillwatch.runtime import materialize

HANDOFF_SECONDS = 30

_OVERLAP_BUCKET_SIZE = 10 * MINUTE


def site_lookup(cameras: DataFrame, traffic: DataFrame | None = None) -> Lookup:
    """Build a lookup from ``camera_id`` to ``site_id``, excluding cameras without a site."""
    camera_sites = cameras.filter("site_id IS NOT NULL").select("camera_id", "site_id")
    return Lookup(camera_sites, "camera_id", traffic)


def neighbour_pairs(cameras: DataFrame) -> DataFrame:
    """Explode neighbour lists into distinct (``camera_id``, ``neighbour_id``) non-self pairs."""
    pairs = cameras.selectExpr(
        "camera_id", "explode(array_distinct(neighbours)) AS neighbour_id"
    )
    return pairs.filter("neighbour_id != camera_id")


def join_pairs_by_bucket(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each pair to its two cameras' rows in the same ``bucket``, as ``own`` and ``other``.

    Each pair is joined first to the camera with fewer rows. This avoids skew: a high-volume
    camera's rows are never fanned out across its neighbours or shuffled into a single task.
    """
    row_counts = df.groupBy("camera_id").count()
    oriented_pairs = (
        pairs.join(row_counts.toDF("camera_id", "own_size"), "camera_id")
        .join(row_counts.toDF("neighbour_id", "other_size"), "neighbour_id")
        .selectExpr(
            *pairs.columns,
            "if(own_size <= other_size, camera_id, neighbour_id) AS quiet_id",
            "if(own_size <= other_size, neighbour_id, camera_id) AS busy_id",
        )
    )
    smaller_side = df.selectExpr(
        "camera_id AS quiet_id", "bucket", "struct(*) AS quiet"
    )
    larger_side = df.selectExpr("camera_id AS busy_id", "bucket", "struct(*) AS busy")
    return (
        oriented_pairs.join(smaller_side, "quiet_id")
        .join(larger_side, ["busy_id", "bucket"])
        .selectExpr(
            *pairs.columns,
            "bucket",
            "if(camera_id = quiet_id, quiet, busy) AS own",
            "if(camera_id = quiet_id, busy, quiet) AS other",
        )
    )


def compute_handoffs(
    sessions: DataFrame, cameras: DataFrame, within: int = HANDOFF_SECONDS
) -> DataFrame:
    """For each camera pair, count the sessions followed by a neighbour's, and average the lag.

    Start times are grouped into buckets of ``within`` seconds, each of which also includes the
    next bucket's starts. Each session is therefore compared with one short array of its
    neighbour's start times. ``sessions`` is scanned multiple times.
    """
    max_lag_micros = within * MICROS_PER_SECOND
    pairs = neighbour_pairs(cameras)
    bucket_start = f"start - pmod(start, {max_lag_micros})"
    buckets = (
        sessions.selectExpr("camera_id", "unix_micros(start_time) AS start")
        .withColumn(
            "bucket",
            F.expr(
                f"explode(array({bucket_start} - {max_lag_micros}, {bucket_start}))"
            ),
        )
        .groupBy("camera_id", "bucket")
        .agg(F.collect_list("start").alias("starts"))
    )
    next_start = f"array_min(filter(other.starts, t -> t > start AND t <= start + {max_lag_micros}))"
    lags = (
        join_pairs_by_bucket(buckets, pairs)
        .withColumn("start", F.explode("own.starts"))
        .filter(f"start < bucket + {max_lag_micros}")
        .selectExpr("camera_id", "neighbour_id", f"{next_start} - start AS lag")
    )
    session_counts = pairs.join(
        sessions.groupBy("camera_id").count(), "camera_id", "left"
    )
    return (
        lags.unionByName(session_counts, allowMissingColumns=True)
        .groupBy("camera_id", "neighbour_id")
        .agg(
            F.expr("coalesce(max(count), 0) AS sessions"),
            F.count("lag").alias("followed"),
            (F.avg("lag") / MICROS_PER_SECOND).alias("mean_lag"),
        )
    )


def assign_incidents(sessions: DataFrame, cameras: DataFrame) -> DataFrame:
    """Assign each session to an incident: a connected component of overlapping neighbour sessions.

    Cameras are neighbours if either lists the other. An incident is keyed by its first session.
    """
    nodes = with_node_id(sessions.select("camera_id", "start_time", "end_time"))
    members = materialize(with_component(nodes, _session_overlap_edges(nodes, cameras)))
    incidents = (
        members.groupBy("component")
        .agg(
            F.expr("min(struct(start_time, camera_id)) AS first"),
            F.max("end_time").alias("incident_end"),
            F.count("*").alias("incident_sessions"),
            F.count_distinct("camera_id").alias("incident_cameras"),
        )
        .selectExpr(
            "first.start_time AS incident_start",
            "first.camera_id AS incident_camera",
            "*",
        )
    )
    incident_lookup = Lookup(materialize(incidents.drop("first")), "component")
    return incident_lookup.join(members).drop("component", "node", "end_time")


def _session_overlap_edges(sessions: DataFrame, cameras: DataFrame) -> DataFrame:
    """Build edges between overlapping sessions. Buckets stay small, as a camera's are disjoint."""
    buckets = F.explode(
        time_buckets_between("start_time", "end_time", _OVERLAP_BUCKET_SIZE)
    )
    pairs = neighbour_pairs(cameras).join(
        cameras.select("camera_id", "site_id"), "camera_id"
    )
    overlap_start = "greatest(own.start_time, other.start_time)"
    # Neighbours usually share a site, so partitioning by site co-locates an incident's edges.
    partition_key = F.hash(
        F.coalesce("site_id", F.hash("camera_id")), time_bucket(overlap_start, HOUR)
    )
    return (
        join_pairs_by_bucket(sessions.withColumn("bucket", buckets), pairs)
        .filter(f"{overlap_start} <= least(own.end_time, other.end_time)")
        .filter(F.col("bucket") == time_bucket(overlap_start, _OVERLAP_BUCKET_SIZE))
        .select(
            F.expr("own.node AS a"),
            F.expr("other.node AS b"),
            partition_key.alias("place"),
        )
        .repartition("place")
        .sortWithinPartitions("place")
    )
