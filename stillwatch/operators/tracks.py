"""Track changed regions across consecutive samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.times import HOUR, time_bucket
from stillwatch.operators.components import with_node_id, with_component
from stillwatch.operators.detection import explode_region_boxes
from stillwatch.operators.ordered import with_previous_second
from stillwatch.operators.sampling import CAMERA_KEYS
from stillwatch.operators.sessions import TIMEOUT

_GRID_CELL_SIZE = 64


def region_tracks(samples: DataFrame, timeout: int = TIMEOUT) -> DataFrame:
    """Return one row per track: a connected component of ``regions`` that overlap across samples.

    Two regions are connected if their bounding boxes share a pixel and their samples are
    consecutive and less than ``timeout`` seconds apart. A track may merge and split, and is
    identified by its first region.
    """
    projected = samples.select("image_id", "camera_id", "ts", "regions")
    lagged = with_previous_second(projected, CAMERA_KEYS, timeout)
    regions = with_node_id(
        explode_region_boxes(lagged, "image_id", "camera_id", "ts", "previous_second")
    )
    return (
        with_component(regions, _region_overlap_edges(regions))
        .groupBy("component", "camera_id")
        .agg(
            F.expr("min(struct(ts, region_no, image_id)) AS first"),
            F.max("ts").alias("end_time"),
            F.count_distinct("image_id").alias("samples"),
            F.count("*").alias("regions"),
            F.max("area").alias("max_area"),
        )
        .selectExpr(
            "first.image_id",
            "first.region_no",
            "camera_id",
            "first.ts AS start_time",
            "end_time",
            "samples",
            "regions",
            "max_area",
        )
    )


def _region_overlap_edges(regions: DataFrame) -> DataFrame:
    """Build edges between overlapping regions, comparing only those that share a grid cell."""
    cells = regions.selectExpr(
        "*",
        f"explode(sequence(x div {_GRID_CELL_SIZE}, (x + w - 1) div {_GRID_CELL_SIZE})) AS cell_x",
    ).selectExpr(
        "*",
        f"explode(sequence(y div {_GRID_CELL_SIZE}, (y + h - 1) div {_GRID_CELL_SIZE})) AS cell_y",
    )
    join_condition = F.expr(
        """old.camera_id = new.camera_id AND unix_seconds(old.ts) = new.previous_second
           AND old.cell_x = new.cell_x AND old.cell_y = new.cell_y
           AND old.x < new.x + new.w AND new.x < old.x + old.w
           AND old.y < new.y + new.h AND new.y < old.y + old.h"""
    )
    partition_key = F.hash("new.camera_id", time_bucket("new.ts", HOUR)).alias("place")
    edges = cells.alias("old").join(cells.alias("new"), join_condition)
    edges = edges.select(
        F.expr("old.node AS a"), F.expr("new.node AS b"), partition_key
    )
    return edges.repartition("place").sortWithinPartitions("place")
