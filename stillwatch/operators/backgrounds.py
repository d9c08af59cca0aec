"""Build the blurred grayscale background images used for background subtraction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.columns import byte_slices
from stillwatch.functions.detector import DEFAULT_DETECTOR, Detector
from stillwatch.functions.times import MICROS_PER_SECOND
from stillwatch.operators.folding import fold_slices
from stillwatch.operators.frames import (
    VIEW_KEYS,
    blur_frames,
    is_valid_image,
    filter_valid_frames,
)
from stillwatch.operators.joins import find_hot_keys, with_salt, with_salt_count
from stillwatch.operators.sampling import IMAGE_TIEBREAKERS

FRAMES_PER_SALT_BUCKET = 50

_MIN_TILE_PIXELS = 32
_MAX_TILE_PIXELS = 16_384
_GRAY_LEVELS = 256
_PARTIAL_AGG_SCHEMA = "images bigint, median binary, histogram binary"


def frames_to_backgrounds(
    frames: DataFrame, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Replace each frame's colour ``pixels`` with the blurred grayscale image."""
    blurred = blur_frames(frames, detector).drop("pixels", "smooth_sum")
    return blurred.withColumnRenamed("smooth", "pixels")


def first_frame_backgrounds(
    images: DataFrame, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Use each camera's earliest valid image as its background, regardless of content."""
    earliest = F.expr(
        "min(struct(ts AS taken_at, frame_id, image_id, width, height, pixels))"
    )
    valid_images = filter_valid_frames(images).filter("ts IS NOT NULL")
    first_frames = (
        valid_images.groupBy("camera_id")
        .agg(earliest.alias("first"))
        .select("camera_id", "first.*")
    )
    return frames_to_backgrounds(first_frames.drop("frame_id"), detector)


def latest_backgrounds(backgrounds: DataFrame) -> DataFrame:
    """Deduplicate backgrounds by camera, keeping the row with the latest ``taken_at``."""
    latest = F.expr("max(struct(taken_at, width, height, pixels)) AS latest")
    return backgrounds.groupBy("camera_id").agg(latest).select("camera_id", "latest.*")


def filter_superseding_backgrounds(
    candidates: DataFrame, existing: DataFrame
) -> DataFrame:
    """Drop candidates whose camera already has a valid background that is at least as recent."""
    valid_existing = existing.filter(is_valid_image(channels=1)).selectExpr(
        "camera_id AS stored_camera", "taken_at AS stored_at"
    )
    return candidates.join(
        valid_existing,
        F.expr("camera_id = stored_camera AND stored_at >= taken_at"),
        "left_anti",
    )


def compute_median_backgrounds(
    frames: DataFrame,
    detector: Detector = DEFAULT_DETECTOR,
    rows_per_lane: int = FRAMES_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute the per-pixel lower median of the blurred frames for each camera and resolution.

    To handle skew, a hot camera is spread across tasks in two ways: its images are split into
    tiles, and its frames are salted into buckets whose partial histograms are then merged.
    """
    hot_keys = find_hot_keys(frames, "camera_id", rows_per_lane)
    with_task_count = with_salt_count(
        filter_valid_frames(frames), hot_keys, "camera_id"
    )
    with_task_count = with_task_count.withColumnRenamed("lanes", "tasks")
    # A histogram is as large as about 1,000 frames, so salting only pays off for the hottest keys.
    salted = with_salt(
        with_task_count.withColumn("lanes", F.expr("ceil(sqrt(tasks / 20))"))
    )
    blurred = blur_frames(salted, detector)
    tiles = _pieces(
        blurred, "smooth", *VIEW_KEYS, "lanes", "lane", count="ceil(tasks / lanes)"
    )
    partials = fold_slices(
        tiles,
        [*VIEW_KEYS, "piece", "lane"],
        [],
        _compute_partial_histogram,
        _PARTIAL_AGG_SCHEMA,
    )
    medians = fold_slices(
        partials,
        [*VIEW_KEYS, "piece"],
        [],
        _merge_partial_histograms,
        "images long, median binary",
    )
    concat_tiles = F.expr("listagg(median) WITHIN GROUP (ORDER BY piece) AS pixels")
    return medians.groupBy(*VIEW_KEYS, "images").agg(concat_tiles)


def _compute_partial_histogram(slices: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    buffered = []
    for batch in slices:
        buffered.append(_binary_column_to_matrix(batch))
        if batch["lanes"][0].as_py() > 1 or sum(map(len, buffered)) > _GRAY_LEVELS:
            break
    else:
        intensities = np.sort(np.concatenate(buffered), axis=0, kind="stable")
        median = intensities[(len(intensities) - 1) // 2].tobytes()
        yield {"images": [len(intensities)], "median": [median], "histogram": [None]}
        return
    image_count, histogram = 0, 0
    for intensities in chain(buffered, map(_binary_column_to_matrix, slices)):
        image_count += len(intensities)
        bins = intensities + _GRAY_LEVELS * np.arange(intensities.shape[1])
        histogram += np.bincount(
            bins.ravel(), minlength=_GRAY_LEVELS * intensities.shape[1]
        )
    yield {
        "images": [image_count],
        "median": [None],
        "histogram": [histogram.astype("<u4").tobytes()],
    }


def _merge_partial_histograms(slices: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    image_count, histogram = 0, 0
    for partials in slices:
        if not partials["median"].null_count:
            yield {"images": partials["images"], "median": partials["median"]}
            return
        image_count += partials["images"].to_numpy().sum()
        histogram += (
            _binary_column_to_matrix(partials, "histogram")
            .view("<u4")
            .sum(axis=0, dtype=np.int64)
        )
    reaches_median = (
        histogram.reshape(-1, _GRAY_LEVELS).cumsum(axis=1) >= (image_count + 1) // 2
    )
    yield {
        "images": [image_count],
        "median": [reaches_median.argmax(axis=1).astype(np.uint8).tobytes()],
    }


def detect_motion_adaptive(
    frames: DataFrame,
    backgrounds: DataFrame,
    detector: Detector = DEFAULT_DETECTOR,
    ema_period: int = 8,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Detect motion in the latest of `matched_frames` per second, using an adaptive background.

    The background is an exponential moving average (EMA) that starts from the camera's stored
    background and gives each new sample a weight of ``1 / ema_period``. Rounding makes each update
    depend on all earlier samples, so the work is partitioned by pixel tile instead of by time.
    Cameras with more rows in ``traffic`` (``frames`` by default) get more tiles. Blurring is
    order-independent and is done up front.
    """
    threshold = detector.threshold

    def subtract_and_update_background(
        slices: Iterator[pa.RecordBatch],
    ) -> Iterator[dict]:
        first_batch = next(slices)
        background = _binary_column_to_matrix(first_batch[:1])[0].astype(np.int32)
        for samples in _keep_latest_per_second(chain([first_batch[1:]], slices)):
            deltas = _binary_column_to_matrix(samples).astype(np.int32)
            updated_backgrounds = np.empty_like(deltas)
            for delta, updated in zip(deltas, updated_backgrounds):
                delta -= background
                background = np.add(
                    background, (delta + ema_period // 2) // ema_period, out=updated
                )
            yield {
                "image_id": samples["image_id"],
                "micros": samples["micros"],
                "changed": (np.abs(deltas) > threshold).sum(axis=1),
                "total": updated_backgrounds.sum(axis=1),
            }

    hot_keys = find_hot_keys(
        frames if traffic is None else traffic, "camera_id", FRAMES_PER_SALT_BUCKET
    )
    timestamped = with_salt_count(
        frames.filter("ts IS NOT NULL").drop("background"), hot_keys, "camera_id"
    )
    frame_columns = ("camera_id", "unix_micros(ts) AS micros", *IMAGE_TIEBREAKERS)
    frame_tiles = _pieces(blur_frames(timestamped, detector), "smooth", *frame_columns)
    # The stored background has a null timestamp, so it sorts before its camera's frames.
    initial_backgrounds = with_salt_count(
        backgrounds.filter(is_valid_image(channels=1)), hot_keys, "camera_id"
    )
    tile_results = fold_slices(
        frame_tiles.unionByName(
            _pieces(initial_backgrounds, "pixels", "camera_id"),
            allowMissingColumns=True,
        ),
        ["camera_id", "piece"],
        ["micros", *IMAGE_TIEBREAKERS],
        subtract_and_update_background,
        "image_id bigint, micros bigint, changed bigint, total bigint",
    )
    return tile_results.groupBy(
        "image_id", "camera_id", F.timestamp_micros("micros").alias("ts")
    ).agg(
        F.sum("changed").alias("changed_pixels"),
        (F.sum("changed") > 0).alias("movement"),
        F.sum("total").alias("background_sum"),
    )


def _keep_latest_per_second(
    slices: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, slices):
        frames = pa.concat_batches([*pending, batch])
        latest_indices = np.flatnonzero(
            np.diff(frames["micros"].to_numpy() // MICROS_PER_SECOND)
        )
        if len(latest_indices):
            yield frames.take(latest_indices)
        pending = [frames[-1:]]
    yield from pending


def _binary_column_to_matrix(
    pieces: pa.RecordBatch, column: str = "levels"
) -> np.ndarray:
    """Return a zero-copy matrix view of equal-length binary values, one row per value."""
    values = pieces[column].cast(pa.binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data, np.uint8)[start:end].reshape(len(values), -1)


def _pieces(
    pictures: DataFrame, gray: str, *keep: str, count: str = "lanes"
) -> DataFrame:
    """Explode each grayscale image into about ``count`` tiles.

    Each output row has the tile index in ``piece`` and the pixel intensities in ``levels``.
    """
    target_size = f"int(ceil(octet_length({gray}) / {count}))"
    tile_size = F.expr(
        f"least(greatest({target_size}, {_MIN_TILE_PIXELS}), {_MAX_TILE_PIXELS})"
    )
    with_tile_size = pictures.withColumn("piece_size", tile_size)
    tiles = byte_slices(
        gray, f"sequence(0, octet_length({gray}) - 1, piece_size)", "piece_size"
    )
    return with_tile_size.select(
        *map(F.expr, keep), F.posexplode(tiles).alias("piece", "levels")
    )
