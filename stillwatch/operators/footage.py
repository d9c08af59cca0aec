"""Extract metadata, frames and motion flags from a table of videos."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.columns import arrow_batched_udf, evaluate_once
from stillwatch.functions.detector import DEFAULT_DETECTOR, Detector, Frame
from stillwatch.functions.pixels import as_colour_array, resize
from stillwatch.operators.frames import IMAGE_COLUMNS, with_struct_fields
from stillwatch.sources.videos import EmbeddedAvi, VideoReader

SCALE = 0.5
"""Downscaling factor applied to frame width and height before any other processing."""

FRAMES_PER_SPLIT = 1_000
BYTES_PER_SPLIT = 2**22
EMBEDDED_READER = EmbeddedAvi()

_UNSPLIT_FRAME_COUNT = 2**31


def probe_videos(videos: DataFrame, reader: VideoReader = EMBEDDED_READER) -> DataFrame:
    """Add each video's dimensions, frame counts, ``frame_rate``, ``duration`` and ``status``.

    The status is 'ok', 'truncated' if frames are missing, or 'unreadable'. ``obstacle`` is the
    reason the frames cannot be timestamped ('unreadable', 'no_start' or 'no_rate'), or null.
    """
    if reader.reads_files:
        videos = videos.repartition(
            videos.sparkSession.sparkContext.defaultParallelism, "video_id"
        )
    return reader.probe(videos).selectExpr(
        "*",
        "try_divide(frame_count, frame_rate) AS duration",
        """CASE WHEN frame_count IS NULL THEN 'unreadable'
                WHEN frames_present < frame_count THEN 'truncated' ELSE 'ok' END AS status""",
        """CASE WHEN frame_count IS NULL THEN 'unreadable'
                WHEN start_ts IS NULL THEN 'no_start'
                WHEN coalesce(frame_rate, 0) = 0 THEN 'no_rate' END AS obstacle""",
    )


def extract_frames(
    probed: DataFrame,
    reader: VideoReader = EMBEDDED_READER,
    sampled: bool = False,
    piece_frames: int = FRAMES_PER_SPLIT,
) -> DataFrame:
    """Explode probed videos into one row per frame, with ``frame_id``, ``pixels`` and ``ts``.

    If ``sampled``, only the last frame of each second is read. A video with no frames produces one
    row with null frame columns, so the same pass also identifies the videos to reject.

    Long videos are split to avoid skew. Files are read in splits distributed across the cluster.
    An embedded video exceeding `BYTES_PER_SPLIT` or ``piece_frames`` is cut into frames by the task
    that reads it, then repartitioned in ranges of that size. Shorter videos are not shuffled.
    """
    spark = probed.sparkSession
    passthrough_columns = [name for name in probed.columns if name != "file_bytes"]
    num_partitions = spark.sparkContext.defaultParallelism

    def plan_splits(videos: DataFrame, split_size: int) -> DataFrame:
        splits = reader.pieces(videos, split_size)
        if not sampled:
            return splits
        current_second, next_second = (
            f"unix_seconds({_frame_time_sql(f'f.{name}')})"
            for name in ("elapsed", "next")
        )
        samples = F.expr(
            f"filter(frames, f -> f.next IS NULL OR {next_second} > {current_second})"
        )
        return splits.withColumn("frames", evaluate_once(samples)).filter(
            "NOT array_size(frames) <=> 0"
        )

    if reader.reads_files:
        total_frames = probed.agg(F.sum("frames_present")).first()[0] or 0
        num_partitions = max(num_partitions, total_frames // piece_frames)
        first_frame_id = F.get("frames", 0)["frame_id"]
        splits = plan_splits(probed, piece_frames).repartition(
            num_partitions, "video_id", first_frame_id
        )
        frames = reader.read(splits, passthrough_columns)
    else:
        split_size_sql = (
            f"least({piece_frames}, ceil({BYTES_PER_SPLIT} / (3D * width * height)))"
        )
        is_long = F.expr(f"(frames_present > {split_size_sql}) IS TRUE")
        short_df, long_df = (
            reader.read(
                plan_splits(probed.filter(predicate), _UNSPLIT_FRAME_COUNT),
                passthrough_columns,
            )
            for predicate in (~is_long, is_long)
        )
        frames = short_df.union(
            long_df.repartition(
                num_partitions, "video_id", F.expr(f"frame_id div {split_size_sql}")
            )
        )
    return frames.withColumn("ts", F.expr(_frame_time_sql("elapsed"))).drop("elapsed")


def _frame_time_sql(elapsed: str) -> str:
    timestamp_sql = f"timestamp_micros(try_add(unix_micros(start_ts), {elapsed}))"
    return f"if(frame_rate > 0, {timestamp_sql}, NULL)"


def skip_untimed_frames(probed: DataFrame) -> DataFrame:
    """Zero ``frames_present`` where ``obstacle`` is set, so `extract_frames` reads no frames."""
    return probed.withColumn(
        "frames_present", F.expr("if(obstacle IS NULL, frames_present, 0)")
    )


def with_first_frame(
    probed: DataFrame, reader: VideoReader = EMBEDDED_READER
) -> DataFrame:
    """Add ``opening``, the pixels of each video's first frame, or null if it has no frames."""
    first_frame_only = probed.selectExpr(
        "*", "frames_present AS all_frames"
    ).withColumn("frames_present", F.expr("if(frames_present > 0, 1L, 0L)"))
    passthrough_columns = [
        name for name in first_frame_only.columns if name != "frames_present"
    ]
    first_frames = reader.read(
        reader.pieces(first_frame_only, 1), passthrough_columns
    ).drop("frame_id", "elapsed")
    return first_frames.withColumnsRenamed(
        {"all_frames": "frames_present", "pixels": "opening"}
    )


def latest_first_frame_backgrounds(
    videos: DataFrame,
    reader: VideoReader = EMBEDDED_READER,
    detector: Detector = DEFAULT_DETECTOR,
) -> DataFrame:
    """Build each camera's background from the first frame of its latest video that has one."""

    def downscale_and_blur(pixels: bytes, width: int, height: int) -> tuple:
        blurred = _downscale_frame(detector, pixels, width, height).smooth
        return blurred.shape[1], blurred.shape[0], blurred.tobytes()

    valid_videos = probe_videos(videos, reader).filter(
        "frames_present > 0 AND start_ts IS NOT NULL"
    )
    latest_sql = (
        "max(struct(start_ts AS taken_at, video_id, width, height, opening AS pixels))"
    )
    first_frames = (
        with_first_frame(valid_videos, reader)
        .filter("opening IS NOT NULL")
        .groupBy("camera_id")
        .agg(F.expr(latest_sql).alias("latest"))
        .select("camera_id", "latest.*")
    )
    background_udf = arrow_batched_udf(
        downscale_and_blur, "struct<width: int, height: int, pixels: binary>"
    )
    return with_struct_fields(
        first_frames.drop("video_id"), background_udf(*IMAGE_COLUMNS)
    )


def detect_video_motion(
    videos: DataFrame,
    reader: VideoReader = EMBEDDED_READER,
    detector: Detector = DEFAULT_DETECTOR,
) -> DataFrame:
    """Flag ``movement`` in the last frame of each second, relative to the video's first frame.

    Frame timestamps are known before reading, and each row carries its video's downscaled
    background, so neither sampling nor comparison needs a join. A video with a non-null
    ``obstacle`` still produces one row.
    """

    def build_background(first_frame: bytes, width: int, height: int) -> bytes:
        return _downscale_frame(detector, first_frame, width, height).smooth.tobytes()

    def has_motion(pixels: bytes, width: int, height: int, background: bytes) -> bool:
        frame = _downscale_frame(detector, pixels, width, height)
        frame.background = np.frombuffer(background, np.uint8).reshape(
            frame.image.shape[:2]
        )
        return bool(frame.mask.any())

    probed = with_first_frame(skip_untimed_frames(probe_videos(videos, reader)), reader)
    background = arrow_batched_udf(build_background, "binary")(
        "opening", "width", "height"
    )
    probed = probed.withColumn("background", background).drop("opening")
    samples = extract_frames(probed, reader, sampled=True)
    movement = evaluate_once(
        arrow_batched_udf(has_motion, "boolean")(*IMAGE_COLUMNS, "background")
    ).alias("movement")
    return samples.select(
        "video_id", "camera_id", "file_path", "obstacle", "ts", movement
    )


def _downscale_frame(
    detector: Detector, pixels: bytes, width: int, height: int
) -> Frame:
    return Frame(detector, resize(as_colour_array(pixels, width, height), SCALE, SCALE))
