"""Batch jobs over the records of the frame topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.functions.columns import byte_count, sha256
from stillwatch.functions.detector import Frame, Measure
from stillwatch.functions.text import base64_unchunked
from stillwatch.functions.times import utc_date
from stillwatch.jobs.archive import FrameArchive
from stillwatch.jobs.boxes import detect_motion_boxes
from stillwatch.jobs.clips import export_clips
from stillwatch.jobs.consumer import TopicConsumer
from stillwatch.jobs.sessions import sessionize_by_detector, sessionize_by_flags
from stillwatch.operators import messages
from stillwatch.operators.descriptions import describe_frames
from stillwatch.operators.frames import decode_frames, measure_frames
from stillwatch.runtime import resolve_output_folder
from stillwatch.sources.store import save
from stillwatch.sources.tables import read_table


def topic_capped_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize by the producers' motion flags, closing on inactivity or at a maximum duration."""
    records_df = read_table(spark, data_dir, "frame_messages")
    return sessionize_by_flags(records_df, resolve_output_folder(spark, output))


def topic_pixel_run_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The detector job: sessions of unbroken motion, found in the pictures themselves."""
    records_df = read_table(spark, data_dir, "frame_messages")
    backgrounds_df = read_table(spark, data_dir, "backgrounds")
    return sessionize_by_detector(
        records_df, backgrounds_df, resolve_output_folder(spark, output)
    )


def topic_motion_boxes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect large moving regions in one image per second, then store and draw their boxes."""
    records_df = read_table(spark, data_dir, "frame_messages")
    backgrounds_df = read_table(spark, data_dir, "backgrounds")
    return detect_motion_boxes(
        records_df, backgrounds_df, resolve_output_folder(spark, output)
    )


def prune_frame_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the topic, prune past days' still frames outside sessions, and report bytes freed."""
    records_df = read_table(spark, data_dir, "frame_messages")
    output = resolve_output_folder(spark, output)
    archive = FrameArchive(spark, output)
    archive.add(messages.decode_messages(records_df, "skip"), version=0)
    (latest_date,) = records_df.agg(F.max(utc_date("appended_at"))).first()
    return archive.prune(before=latest_date)


def decode_messages(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Decode valid messages into typed rows. In strict mode, a malformed message fails the job."""
    records_df = read_table(spark, data_dir, "frame_messages")
    return messages.decode_messages(records_df, "fail" if strict else "skip").select(
        "partition_no",
        "log_offset",
        "camera_id",
        "ts",
        "frame_id",
        "frame_rate",
        byte_count("payload").alias("payload_bytes"),
        sha256("payload").alias("payload_sha256"),
        "movement",
    )


def message_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed records with their raw bytes and return the error for each."""
    decoded_df = messages.decode_messages(
        read_table(spark, data_dir, "frame_messages"), "flag"
    )
    rejects_df = save(
        messages.rejected_records(decoded_df),
        f"{resolve_output_folder(spark, output)}/rejects",
    )
    size_col = byte_count("msg_value").alias("value_bytes")
    return rejects_df.select("partition_no", "log_offset", "error", size_col)


def frame_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a formatted log line for each sampled message."""
    records_df = read_table(spark, data_dir, "frame_messages")
    size_expr = "octet_length(payload) AS payload_bytes"
    samples_df = messages.sample_messages(
        records_df, "timestamp", "frame_rate", size_expr
    )
    return describe_frames(samples_df).select("camera_id", "ts", "description")


def republish_sampled_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a downsampled topic with one message per camera and second, and read it back."""
    records_df = read_table(spark, data_dir, "frame_messages")
    samples_df = messages.sample_messages(
        records_df, "frame_rate", "movement", "payload"
    )
    encoded_df = messages.encode_messages(samples_df).select("msg_key", "msg_value")
    republished_df = save(encoded_df, f"{resolve_output_folder(spark, output)}/topic")
    return messages.decode_messages(republished_df).select(
        "camera_id",
        "ts",
        "frame_id",
        sha256(base64_unchunked("payload")).alias("base64_sha256"),
        F.col("msg_value").cast("string"),
    )


def decode_pictures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode and store each sampled image, and return its dimensions and per-channel pixel sums."""

    def sum_channels(frame: Frame) -> tuple:
        return tuple(int(frame.image[..., channel].sum()) for channel in range(3))

    channel_sums = Measure(
        "struct<blue_sum: bigint, green_sum: bigint, red_sum: bigint>", sum_channels
    )
    samples_df = messages.sample_messages(
        read_table(spark, data_dir, "frame_messages"), "payload"
    )
    images_df = measure_frames(decode_frames(samples_df), sums=channel_sums).selectExpr(
        "camera_id",
        "ts",
        "frame_id",
        "pixels IS NOT NULL AS decoded",
        "width",
        "height",
        "sums.*",
        "pixels",
    )
    return save(images_df, f"{resolve_output_folder(spark, output)}/pictures").drop(
        "pixels"
    )


def topic_resumed_reads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consume the topic in daily batches and return offsets and counts per batch and partition."""
    records_df = read_table(spark, data_dir, "frame_messages")
    consumer = TopicConsumer(spark, resolve_output_folder(spark, output))
    for (day,) in sorted(
        records_df.select(utc_date("appended_at")).distinct().collect()
    ):
        consumer.read_until(records_df, day)
    schema = "read_date date, partition_no int, log_offset bigint, error string"
    return (
        consumer.records.read(schema=schema)
        .groupBy("read_date", "partition_no")
        .agg(
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.count("*").alias("records"),
            F.count("error").alias("malformed"),
        )
    )


def export_session_clips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each capped session's frames to a clip file and return one row per clip."""
    records_df = read_table(spark, data_dir, "frame_messages")
    return export_clips(records_df, resolve_output_folder(spark, output))
