"""Batch and streaming transformations for DataFrames of colour frames.

A frame has ``width``, ``height`` and ``pixels`` (BGR bytes in row-major order). Every operator
is a narrow transformation (no shuffle) and returns null results for null pixels.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.columns import arrow_batched_udf, evaluate_once
from stillwatch.functions.detector import (
    DEFAULT_DETECTOR,
    MEASURES,
    Detector,
    Measure,
    make_measures_udf,
)
from stillwatch.functions.jpeg import QUALITY, decode_jpeg, encode_jpeg
from stillwatch.functions.pixels import MIN_SIDE, as_colour_array, resize

IMAGE_COLUMNS = ("pixels", "width", "height")
VIEW_KEYS = ("camera_id", "width", "height")


def is_valid_image(channels: int = 3) -> Column:
    """Check that an image meets the minimum size and its byte length matches its dimensions."""
    return F.expr(
        f"""coalesce(width >= {MIN_SIDE} AND height >= {MIN_SIDE}
                     AND octet_length(pixels) / {channels} = bigint(width) * height, false)"""
    )


def filter_valid_frames(frames: DataFrame) -> DataFrame:
    return frames.filter(is_valid_image())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate an expensive struct once, and add or replace a column for each of its fields."""
    struct_df = df.withColumn("_fields", evaluate_once(struct))
    field_names = struct_df.schema["_fields"].dataType.names
    return struct_df.drop(*field_names).select("*", "_fields.*").drop("_fields")


def measure_frames(
    frames: DataFrame,
    *names: str,
    detector: Detector = DEFAULT_DETECTOR,
    **custom_measures: Measure,
) -> DataFrame:
    """Add a column for each of the named `MEASURES` and for each custom measure.

    Difference measures require a ``background`` column.
    """
    measures = {name: MEASURES[name] for name in names} | custom_measures
    input_columns = (
        [*IMAGE_COLUMNS, "background"]
        if "background" in frames.columns
        else IMAGE_COLUMNS
    )
    return with_struct_fields(
        frames, make_measures_udf(measures, detector)(*input_columns)
    )


def resize_frames(frames: DataFrame, fx: float = 0.5, fy: float = 0.5) -> DataFrame:
    """Scale every frame by ``fx`` and ``fy``, and add the resized image's ``pixel_sum``."""
    if fx <= 0 or fy <= 0:
        raise ValueError(f"scale factors must be positive, not {fx} and {fy}")

    def resize_frame(pixels: bytes, width: int, height: int) -> tuple:
        image = resize(as_colour_array(pixels, width, height), fx, fy)
        return image.shape[1], image.shape[0], image.tobytes(), int(image.sum())

    return_type = "struct<width: int, height: int, pixels: binary, pixel_sum: bigint>"
    return with_struct_fields(
        frames, arrow_batched_udf(resize_frame, return_type)(*IMAGE_COLUMNS)
    )


def pixel_sum(pixels: str) -> Column:
    """Return the sum of an image's byte values."""

    def sum_bytes(data: bytes) -> int:
        return int(np.frombuffer(data, np.uint8).sum())

    return arrow_batched_udf(sum_bytes, "bigint")(pixels)


def gray_frames(frames: DataFrame) -> DataFrame:
    """Add ``gray``, the grayscale image with one byte per pixel, and ``gray_sum``."""
    return measure_frames(frames, "gray", "gray_sum")


def blur_frames(frames: DataFrame, detector: Detector = DEFAULT_DETECTOR) -> DataFrame:
    """Add ``smooth``, the grayscale image after the detector's blur, and ``smooth_sum``."""
    return measure_frames(frames, "smooth", "smooth_sum", detector=detector)


def compress_frames(frames: DataFrame, quality: int | Column = QUALITY) -> DataFrame:
    """Add ``payload``, the JPEG-encoded image."""
    return frames.withColumn(
        "payload",
        evaluate_once(encode_jpeg(frames.sparkSession, *IMAGE_COLUMNS, quality)),
    )


def decode_frames(frames: DataFrame) -> DataFrame:
    """Decode ``payload`` into image columns, which are null if it is not a complete JPEG."""
    return with_struct_fields(frames, decode_jpeg(frames.sparkSession, "payload"))
