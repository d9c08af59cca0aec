"""Batch plans that run motion detection and its individual stages on archived, decoded frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.functions.columns import byte_count, sha256
from stillwatch.functions.detector import DEFAULT_DETECTOR, Measure
from stillwatch.functions.pixels import cell_sums
from stillwatch.operators import detection, frames, sessions, tracks
from stillwatch.operators.joins import Lookup
from stillwatch.operators.sampling import filter_moving_frames
from stillwatch.runtime import materialize, resolve_output_folder
from stillwatch.sources.store import save, save_all
from stillwatch.sources.tables import read_table

HEATMAP_CELL_SIZE = 8


def load_images_and_backgrounds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lookup]:
    images_df = read_table(spark, data_dir, "frame_images")
    return images_df, detection.build_background_lookup(
        read_table(spark, data_dir, "backgrounds"), images_df
    )


def matched_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived images eligible for motion detection, joined to their backgrounds."""
    return detection.matched_frames(*load_images_and_backgrounds(spark, data_dir))


def flagged_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest `matched_images` row per camera and second, with its motion flag."""
    return detection.sample_measured_frames(
        detection.flag_motion(matched_images(spark, data_dir))
    )


def resize_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resize valid images to half size, save them and return their checksums."""
    resized_df = frames.resize_frames(
        frames.filter_valid_frames(read_table(spark, data_dir, "frame_images"))
    )
    resized_df = resized_df.withColumn("pixel_sha256", sha256("pixels"))
    saved_df = save(resized_df, f"{resolve_output_folder(spark, output)}/halved")
    return saved_df.select("image_id", "width", "height", "pixel_sum", "pixel_sha256")


def compress_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid images as JPEG at quality 95 and report their raw and compressed sizes."""
    images_df = frames.filter_valid_frames(read_table(spark, data_dir, "frame_images"))
    return frames.compress_frames(images_df).select(
        "image_id",
        "width",
        "height",
        byte_count("pixels").alias("raw_bytes"),
        byte_count("payload").alias("jpeg_bytes"),
        F.col("payload").alias("jpeg"),
    )


def smooth_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save valid images in grayscale, before and after blurring, and return their checksums."""
    images_df = frames.filter_valid_frames(read_table(spark, data_dir, "frame_images"))
    gray_df = frames.measure_frames(
        images_df, "gray", "gray_sum", "smooth", "smooth_sum"
    )
    gray_df = gray_df.withColumns(
        {"gray_sha256": sha256("gray"), "smooth_sha256": sha256("smooth")}
    )
    saved_df = save(
        gray_df.drop("pixels"), f"{resolve_output_folder(spark, output)}/smoothed"
    )
    return saved_df.select(
        "image_id", "gray_sum", "gray_sha256", "smooth_sum", "smooth_sha256"
    )


def motion_masks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each image's changed-pixel mask and return its background difference metrics."""
    metric_cols = ("diff_sum", "diff_max", "changed_pixels")
    masks_df = frames.measure_frames(
        matched_images(spark, data_dir), "diff", "mask", *metric_cols
    )
    masks_df = masks_df.withColumns(
        {"diff_sha256": sha256("diff"), "mask_sha256": sha256("mask")}
    )
    masks_df = masks_df.drop("pixels", "background", "diff")
    saved_df = save(masks_df, f"{resolve_output_folder(spark, output)}/masks")
    return saved_df.select("image_id", *metric_cols, "diff_sha256", "mask_sha256")


def motion_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box and area of every outermost changed region in each image."""
    regions_df = detection.with_motion_regions(matched_images(spark, data_dir))
    is_large = F.col("area") > DEFAULT_DETECTOR.min_area
    return detection.explode_region_boxes(regions_df, "image_id").withColumn(
        "large", is_large
    )


def detect_motion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each image's motion flag and the bounding boxes of its large regions.

    Also writes one row per box to ``boxes``, and rejected images with the reason to ``set_aside``.
    """
    results_df = materialize(
        detection.detect_motion(*load_images_and_backgrounds(spark, data_dir))
    )
    id_cols = ("image_id", "camera_id", "ts")
    save_all(
        resolve_output_folder(spark, output),
        boxes=detection.explode_region_boxes(results_df, *id_cols).withColumnRenamed(
            "region_no", "box_no"
        ),
        set_aside=results_df.filter(~detection.is_ok()).selectExpr(
            *id_cols, "status AS reason"
        ),
    )
    box_cols = F.size("regions").alias(
        "box_count"
    ), detection.format_region_boxes().alias("boxes")
    return results_df.filter(detection.is_ok()).select(
        *id_cols, "changed_pixels", "movement", *box_cols
    )


def annotate_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Draw green bounding boxes around large regions, save the images and return checksums."""
    annotated_df = detection.annotate_frames(matched_images(spark, data_dir))
    annotated_df = annotated_df.drop("background").withColumn(
        "pixel_sha256", sha256("pixels")
    )
    saved_df = save(annotated_df, f"{resolve_output_folder(spark, output)}/annotated")
    return saved_df.select("image_id", "box_count", "painted_pixels", "pixel_sha256")


def pixel_capped_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build capped sessions from detected motion, for cameras that send no motion flag."""
    return sessions.capped_sessions(flagged_samples(spark, data_dir))


def session_key_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each detected session's most changed frame as a preview and return its metadata."""
    moving_df = materialize(filter_moving_frames(flagged_samples(spark, data_dir)))
    session_frames_df = sessions.attach_sessions(
        moving_df, sessions.capped_sessions(moving_df), start_time="start_time"
    )
    sort_key = "struct(changed_pixels, -unix_micros(ts))"
    key_frames_df = session_frames_df.groupBy("camera_id", "start_time").agg(
        F.expr(f"max_by(struct(image_id, ts, changed_pixels), {sort_key}) AS frame"),
        F.avg("changed_pixels").alias("mean_changed_pixels"),
    )
    key_frames_df = materialize(
        key_frames_df.select(
            "camera_id", "start_time", "frame.*", "mean_changed_pixels"
        )
    )
    images_df = read_table(spark, data_dir, "frame_images").select(
        "image_id", *frames.IMAGE_COLUMNS
    )
    # Semi-join on the IDs alone, which can still be broadcast when the full rows are too large.
    key_images_df = Lookup(
        key_frames_df.select("image_id"), "image_id", key_frames_df
    ).join(images_df, "left_semi")
    previews_df = key_frames_df.join(key_images_df.hint("merge"), "image_id")
    return save(
        previews_df, f"{resolve_output_folder(spark, output)}/key_frames"
    ).select(key_frames_df.columns)


def motion_heatmap(
    spark: SparkSession, data_dir: str, cell: int = HEATMAP_CELL_SIZE
) -> DataFrame:
    """Compute how often each square grid cell of each camera's view changed."""
    cell_counts = Measure(
        "array<int>", lambda frame: cell_sums(frame.mask, cell).ravel()
    )
    cells_per_row = f"((width + {cell} - 1) div {cell})"
    cell_area = f"least({cell}, width - cell_x * {cell}) * least({cell}, height - cell_y * {cell})"
    return (
        frames.measure_frames(matched_images(spark, data_dir), counts=cell_counts)
        .selectExpr(*frames.VIEW_KEYS, "posexplode(counts) AS (cell, changed)")
        .groupBy(*frames.VIEW_KEYS, "cell")
        .agg(
            F.count("*").alias("images"),
            F.expr("count_if(changed > 0) AS changed_images"),
            F.sum("changed").alias("changed_pixels"),
        )
        .selectExpr(
            "camera_id",
            f"int(cell % {cells_per_row}) AS cell_x",
            f"int(cell div {cells_per_row}) AS cell_y",
            "images",
            "changed_images",
            "changed_pixels",
            f"changed_pixels / (images * {cell_area}) AS heat",
        )
    )


def region_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changed regions across frames to count passing objects rather than frames."""
    regions_df = detection.with_motion_regions(matched_images(spark, data_dir))
    return tracks.region_tracks(detection.sample_measured_frames(regions_df))
