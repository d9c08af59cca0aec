"""Plans that build, audit and refresh camera backgrounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.functions.columns import sha256
from stillwatch.jobs import footage
from stillwatch.operators import backgrounds
from stillwatch.operators.frames import VIEW_KEYS, is_valid_image, pixel_sum
from stillwatch.operators.ordered import collapse_runs
from stillwatch.operators.sampling import CAMERA_KEYS
from stillwatch.plans.archive import flagged_samples, matched_images
from stillwatch.runtime import resolve_output_folder
from stillwatch.sources.backgrounds import save_backgrounds
from stillwatch.sources.store import KeyedTable
from stillwatch.sources.tables import read_table

SCENE_CHANGE_PIXEL_RATIO = 0.5
SCENE_CHANGE_SAMPLES = 3


def build_backgrounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each camera's first archived frame as its background and return its metadata."""
    backgrounds_df = backgrounds.first_frame_backgrounds(
        read_table(spark, data_dir, "frame_images")
    )
    saved_df = save_backgrounds(backgrounds_df, resolve_output_folder(spark, output))
    saved_df = saved_df.withColumnRenamed("taken_at", "ts")
    return _with_checksums(saved_df, "camera_id", "image_id", "ts", "width", "height")


def median_backgrounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save backgrounds from the per-pixel median of all frames, robust to passing objects."""
    backgrounds_df = backgrounds.compute_median_backgrounds(
        read_table(spark, data_dir, "frame_images")
    )
    saved_df = save_backgrounds(backgrounds_df, resolve_output_folder(spark, output))
    return _with_checksums(saved_df, *VIEW_KEYS, "images")


def _with_checksums(images_df: DataFrame, *columns: str) -> DataFrame:
    checksum_cols = pixel_sum("pixels").alias("pixel_sum"), sha256("pixels").alias(
        "pixel_sha256"
    )
    return images_df.select(*columns, *checksum_cols)


def refresh_backgrounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert backgrounds from each camera's latest video into a copy of the backgrounds table."""
    table = KeyedTable(
        spark, f"{resolve_output_folder(spark, output)}/backgrounds", CAMERA_KEYS
    )
    table.write(read_table(spark, data_dir, "backgrounds"), version=0)
    merged_df = footage.refresh_backgrounds(
        read_table(spark, data_dir, "videos"), table
    )
    checksum = sha256("pixels").alias("pixel_sha256")
    return merged_df.select(
        "camera_id", "action", "taken_at", "width", "height", checksum
    )


def background_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cameras lack a valid background and how many images are affected."""
    valid_size = F.when(is_valid_image(), F.struct("width", "height")).alias("size")
    image_counts_df = (
        read_table(spark, data_dir, "frame_images")
        .groupBy("camera_id", valid_size)
        .count()
    )
    backgrounds_df = read_table(spark, data_dir, "backgrounds").select(
        "camera_id",
        F.when(is_valid_image(channels=1), "sound")
        .otherwise("damaged")
        .alias("background"),
        F.when(is_valid_image(channels=1), F.struct("width", "height")).alias(
            "background_size"
        ),
    )
    cameras_df = read_table(spark, data_dir, "cameras").selectExpr(
        "camera_id", "true AS registered"
    )
    conditions = {
        "images": "true",
        "unsound_images": "size IS NULL",
        "wrong_size_images": "size != background_size",
        "matched_images": "size = background_size",
    }
    return (
        image_counts_df.join(backgrounds_df, "camera_id", "full")
        .join(cameras_df, "camera_id", "full")
        .fillna({"registered": False, "background": "missing", "count": 0})
        .groupBy("camera_id", "registered", "background")
        .agg(
            *(
                F.expr(f"sum(if({cond}, count, 0)) AS {name}")
                for name, cond in conditions.items()
            )
        )
    )


def scene_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals where most pixels changed, e.g. after a lighting change or camera move."""
    samples_df = flagged_samples(spark, data_dir).selectExpr(
        "camera_id",
        "ts",
        "changed_pixels / (width * height) AS share",
        f"share > {SCENE_CHANGE_PIXEL_RATIO} AS swamped",
    )
    runs_df = collapse_runs(
        samples_df,
        CAMERA_KEYS,
        fields=["swamped"],
        continues=F.expr("previous.swamped = current.swamped"),
        totals={"share": F.sum},
        wanted=F.expr(f"first.swamped AND length >= {SCENE_CHANGE_SAMPLES}"),
    )
    return runs_df.selectExpr(
        "camera_id",
        "first.ts AS start_time",
        "last.ts AS end_time",
        "length AS samples",
        "share / length AS mean_share",
    )


def adaptive_background_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect motion against an adaptive background that gradually absorbs persistent changes."""
    backgrounds_df, images_df = (
        read_table(spark, data_dir, name) for name in ("backgrounds", "frame_images")
    )
    return backgrounds.detect_motion_adaptive(
        matched_images(spark, data_dir), backgrounds_df, traffic=images_df
    )
