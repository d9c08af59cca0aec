"""Schemas and readers for the camera fleet's input tables, each a Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stillwatch.runtime import SESSION_DEFAULTS, WIDE_ROW_DEFAULTS, apply_defaults
from stillwatch.sources.watching import watch_files

SCHEMAS = {
    "frame_messages": (
        "log_offset bigint, partition_no int, appended_at timestamp, "
        "msg_key binary, msg_value binary"
    ),
    "frame_log": (
        "entry_id bigint, camera_id string, frame_id bigint, ts timestamp, frame_rate double, "
        "payload_bytes int, movement boolean, arrived_at timestamp"
    ),
    "frame_images": (
        "image_id bigint, camera_id string, frame_id bigint, ts timestamp, "
        "width int, height int, pixels binary"
    ),
    "frame_labels": "image_id bigint, seen string",
    "frame_boxes": "image_id bigint, boxes array<struct<seen:string,x:int,y:int,w:int,h:int>>",
    "backgrounds": "camera_id string, taken_at timestamp, width int, height int, pixels binary",
    "videos": (
        "video_id bigint, camera_id string, file_path string, start_ts timestamp, "
        "file_bytes binary"
    ),
    "mp4_videos": (
        "video_id bigint, camera_id string, file_path string, start_ts timestamp, "
        "file_bytes binary"
    ),
    "cameras": "camera_id string, site_id bigint, place_name string, neighbours array<string>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return read_as(spark, table_path(data_dir, name), name)


def read_as(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data from any path using the named table's schema."""
    _apply_table_defaults(spark, name)
    return _select_schema_columns(name, spark.read.schema(SCHEMAS[name]).parquet(path))


def watch_as(
    spark: SparkSession, path: str, name: str, bounded: bool = True
) -> DataFrame:
    """Stream existing and new Parquet files under a directory using the named table's schema."""
    _apply_table_defaults(spark, name)
    return watch_files(spark, path, SCHEMAS[name], bounded=bounded)


def _apply_table_defaults(spark: SparkSession, name: str) -> None:
    apply_defaults(
        spark, WIDE_ROW_DEFAULTS if "binary" in SCHEMAS[name] else SESSION_DEFAULTS
    )


def _select_schema_columns(name: str, df: DataFrame) -> DataFrame:
    """Select the schema's columns, dropping any others added by partition discovery."""
    return df.selectExpr(*(field.split()[0] for field in SCHEMAS[name].split(", ")))
