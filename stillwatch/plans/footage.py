"""Jobs that process the table of uploaded videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.functions.columns import byte_count, sha256
from stillwatch.jobs.footage import (
    VIDEO_COLUMNS,
    FramePublisher,
    backfill_sessions,
    catalog_videos,
    store_frames,
)
from stillwatch.operators.joins import Lookup
from stillwatch.operators.messages import decode_messages
from stillwatch.runtime import materialize, resolve_output_folder
from stillwatch.sources.tables import read_table


def video_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each video's frame rate, frame count, duration and integrity status."""
    return catalog_videos(
        read_table(spark, data_dir, "videos"), resolve_output_folder(spark, output)
    )


def extract_video_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save every video frame at full size and return the frame metadata with timestamps."""
    return store_frames(
        read_table(spark, data_dir, "videos"), resolve_output_folder(spark, output)
    )


def publish_video_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the producer: publish all video frames as half-size JPEG messages and read them back."""
    publisher = FramePublisher(spark, resolve_output_folder(spark, output))
    publisher.publish_new(read_table(spark, data_dir, "videos"))
    return decode_messages(publisher.topic.read(), "flag").selectExpr(
        "video_id",
        "frame_id",
        "camera_id",
        "ts",
        "frame_rate",
        "width",
        "height",
        "string(msg_value) AS msg_value",
    )


def video_motion_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessions of unbroken motion straight from footage, without messages or JPEG between."""
    return backfill_sessions(
        read_table(spark, data_dir, "videos"), resolve_output_folder(spark, output)
    )


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicates of videos with a lower ID, which would be published again."""
    videos_df = read_table(spark, data_dir, "videos").filter("file_bytes IS NOT NULL")
    size = byte_count("file_bytes").alias("file_size")
    digest = sha256("file_bytes").alias("digest")
    hashed_df = materialize(videos_df.select(*VIDEO_COLUMNS, size, digest))
    originals_df = hashed_df.groupBy("digest").agg(
        F.min("video_id").alias("original_id"), F.count("*").alias("uploads")
    )
    duplicate_lookup = Lookup(originals_df.filter("uploads > 1"), "digest")
    return (
        duplicate_lookup.join(hashed_df)
        .filter("video_id != original_id")
        .drop("digest")
    )
