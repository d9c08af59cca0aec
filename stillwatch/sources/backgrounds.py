"""Persist background images between jobs and import them from JPEG files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stillwatch.operators.backgrounds import latest_backgrounds
from stillwatch.operators.frames import decode_frames, gray_frames
from stillwatch.runtime import materialize
from stillwatch.sources.store import load, save


def save_backgrounds(backgrounds: DataFrame, output: str) -> DataFrame:
    """Write backgrounds losslessly to the ``backgrounds`` table and return the stored rows."""
    return save(backgrounds, f"{output}/backgrounds")


def load_backgrounds(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest background per camera from a table or a glob such as ``views/*.jpg``.

    Each JPEG file must be named after its camera ID and have the detector's blur already applied.
    """
    backgrounds = (
        _load_jpeg_backgrounds(spark, path)
        if path.endswith((".jpg", ".jpeg"))
        else load(spark, path)
    )
    return materialize(latest_backgrounds(backgrounds))


def _load_jpeg_backgrounds(spark: SparkSession, pattern: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(pattern)
    encoded_df = files_df.selectExpr(
        "regexp_extract(path, '([^/]*)[.]jpe?g$') AS camera_id",
        "modificationTime AS taken_at",
        "content AS payload",
    )
    return (
        gray_frames(decode_frames(encoded_df))
        .drop("pixels")
        .withColumnRenamed("gray", "pixels")
    )
