"""Detect motion by per-camera background subtraction, in batch or streaming queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.detector import DEFAULT_DETECTOR, Detector, Frame, Measure
from stillwatch.functions.regions import box_outline_mask
from stillwatch.operators.frames import decode_frames, is_valid_image, measure_frames
from stillwatch.operators.joins import Lookup
from stillwatch.operators.sampling import (
    IMAGE_TIEBREAKERS,
    MESSAGE_TIEBREAKERS,
    sample_latest,
)

STATUS_OK = "ok"
BOX_COLOUR = (0, 255, 0)
BOX_THICKNESS = 2


def build_background_lookup(
    backgrounds: DataFrame, traffic: DataFrame | None = None
) -> Lookup:
    """Build a lookup from backgrounds (one row per camera), setting invalid images to null."""
    validated = backgrounds.select(
        "camera_id",
        F.lit(True).alias("has_background"),
        F.col("width").alias("background_width"),
        F.col("height").alias("background_height"),
        F.when(is_valid_image(channels=1), F.col("pixels")).alias("background"),
    )
    return Lookup(validated, "camera_id", traffic)


def attach_background(frames: DataFrame, backgrounds: Lookup) -> DataFrame:
    """Add ``status``, and the ``background`` of each frame whose status is 'ok'.

    The other statuses, in order of precedence, are 'bad_image', 'no_background', 'bad_background'
    and 'wrong_size'. Frames with a JPEG ``payload`` instead of pixels are decoded after the join,
    so that they stay compressed during any shuffle.
    """
    joined = backgrounds.join(frames, "left")
    if "pixels" not in frames.columns:
        joined = decode_frames(joined).drop("payload")
    background_status = F.expr(f"""CASE WHEN has_background IS NULL THEN 'no_background'
                 WHEN background IS NULL THEN 'bad_background'
                 WHEN width != background_width OR height != background_height THEN 'wrong_size'
                 ELSE '{STATUS_OK}' END""")
    return (
        joined.withColumn(
            "status", F.when(is_valid_image(), background_status).otherwise("bad_image")
        )
        .withColumn("background", F.when(is_ok(), F.col("background")))
        .drop("has_background", "background_width", "background_height")
    )


def is_ok() -> Column:
    return F.col("status") == STATUS_OK


def matched_frames(frames: DataFrame, backgrounds: Lookup) -> DataFrame:
    """Return the valid frames that have a usable background, joined with that ``background``."""
    return attach_background(frames, backgrounds).filter(is_ok()).drop("status")


def sample_measured_frames(measured: DataFrame) -> DataFrame:
    """Downsample measured `matched_frames` output to the latest frame per camera and second.

    Measuring the few frames that sampling drops is cheaper than shuffling all the image data.
    """
    return sample_latest(measured.drop("pixels", "background"), IMAGE_TIEBREAKERS).drop(
        "window_start"
    )


def diff_frames(frames: DataFrame, detector: Detector = DEFAULT_DETECTOR) -> DataFrame:
    """Add ``diff``, the blurred frame's absolute difference from the background, and its sum and max."""
    return measure_frames(frames, "diff", "diff_sum", "diff_max", detector=detector)


def mask_frames(frames: DataFrame, detector: Detector = DEFAULT_DETECTOR) -> DataFrame:
    """Add ``mask``, which is 255 at changed pixels and 0 elsewhere, and ``changed_pixels``."""
    return measure_frames(frames, "mask", "changed_pixels", detector=detector)


def flag_motion(frames: DataFrame, detector: Detector = DEFAULT_DETECTOR) -> DataFrame:
    """Add ``changed_pixels`` and ``movement``, which is true if at least one pixel changed."""
    return _with_movement(measure_frames(frames, "changed_pixels", detector=detector))


def with_motion_regions(
    frames: DataFrame, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Add ``regions``: each outermost changed region's bounding box and area, top left first."""
    return measure_frames(frames, "regions", detector=detector)


def filter_large_regions(
    frames: DataFrame, min_area: float = DEFAULT_DETECTOR.min_area
) -> DataFrame:
    """Filter the ``regions`` array to those with an area greater than ``min_area``."""
    return frames.withColumn(
        "regions", F.filter("regions", lambda r: r["area"] > min_area)
    )


def explode_region_boxes(frames: DataFrame, *keys: str) -> DataFrame:
    """Explode ``regions`` into rows of the keys, a 1-based ``region_no``, x, y, w, h and area."""
    exploded = frames.selectExpr(*keys, "posexplode(regions) AS (position, region)")
    return exploded.selectExpr(*keys, "position + 1 AS region_no", "region.*")


def format_region_boxes() -> Column:
    """Format the bounding boxes in ``regions`` as 'x,y,w,h', separated by semicolons."""
    return F.expr(
        "array_join(transform(regions, r -> concat_ws(',', r.x, r.y, r.w, r.h)), ';')"
    )


def annotate_frames(
    frames: DataFrame,
    detector: Detector = DEFAULT_DETECTOR,
    colour: tuple[int, int, int] = BOX_COLOUR,
    thickness: int = BOX_THICKNESS,
) -> DataFrame:
    """Draw a bounding box around each large region, and add ``box_count`` and ``painted_pixels``."""
    annotated = measure_frames(
        frames, detector=detector, drawing=_annotation_measure(colour, thickness)
    )
    return annotated.drop("pixels").select("*", "drawing.*").drop("drawing")


def _annotation_measure(
    colour: tuple[int, int, int], thickness: int, only_with_boxes: bool = False
) -> Measure:
    if thickness < 1:
        raise ValueError(f"lines must be at least 1 pixel thick, not {thickness}")

    def draw_boxes(frame: Frame) -> tuple | None:
        large_regions = [
            region for region in frame.regions if region.area > frame.detector.min_area
        ]
        if only_with_boxes and not large_regions:
            return None
        outline_mask = box_outline_mask(frame.mask.shape, large_regions, thickness)
        image = frame.image.copy()
        image[outline_mask] = colour
        return image.tobytes(), len(large_regions), int(outline_mask.sum())

    return Measure(
        "struct<pixels: binary, box_count: int, painted_pixels: bigint>", draw_boxes
    )


def detect_motion(
    frames: DataFrame,
    backgrounds: Lookup,
    detector: Detector = DEFAULT_DETECTOR,
    draw: bool = False,
) -> DataFrame:
    """Run full detection, adding ``status``, ``changed_pixels``, ``movement`` and large ``regions``.

    Frames whose status is not 'ok' are kept with null results. The image columns are dropped. If
    ``draw`` is set, frames with a large region get a ``drawing``, annotated as in `annotate_frames`.
    """
    with_background = attach_background(frames, backgrounds)
    extra_measures = (
        {
            "drawing": _annotation_measure(
                BOX_COLOUR, BOX_THICKNESS, only_with_boxes=True
            )
        }
        if draw
        else {}
    )
    measured = measure_frames(
        with_background,
        "changed_pixels",
        "regions",
        detector=detector,
        **extra_measures,
    )
    return filter_large_regions(
        _with_movement(measured.drop("pixels", "background")), detector.min_area
    )


def judge_frames(
    frames: DataFrame, backgrounds: Lookup, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Like `detect_motion`, but skip region detection, which sessionization does not need."""
    flagged = flag_motion(attach_background(frames, backgrounds), detector)
    return flagged.drop("pixels", "background")


def skipped_samples(detections: DataFrame) -> DataFrame:
    """Return the identifying columns and ``reason`` of sampled messages that detection skipped."""
    return detections.filter(~is_ok()).selectExpr(
        "camera_id", "ts", *MESSAGE_TIEBREAKERS, "status AS reason"
    )


def _with_movement(frames: DataFrame) -> DataFrame:
    return frames.withColumn("movement", F.expr("changed_pixels > 0"))
