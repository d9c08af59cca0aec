"""Batch job that computes motion bounding boxes from a bounded read of the frame topic."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.detector import DEFAULT_DETECTOR, Detector
from stillwatch.operators import detection, messages
from stillwatch.runtime import materialize
from stillwatch.sources.store import save_all

_SAMPLE_KEY = ("camera_id", "ts", "frame_id")


def detect_motion_boxes(
    records: DataFrame,
    backgrounds: DataFrame,
    output: str,
    detector: Detector = DEFAULT_DETECTOR,
) -> DataFrame:
    """Return the changed pixel count and bounding boxes for one frame per camera per second.

    Writes one row per large region to ``boxes``, and annotated frames with at least one box to
    ``pictures``. Samples that cannot be analysed go to ``skipped`` and malformed records to
    ``rejects``, each with a reason.
    """
    lookup = detection.build_background_lookup(
        backgrounds, traffic=messages.with_camera_key(records)
    )
    detect = partial(
        detection.detect_motion, backgrounds=lookup, detector=detector, draw=True
    )
    samples_and_rejects = materialize(
        messages.sample_with_rejects(records, "payload", then=detect)
    )
    samples = messages.filter_valid_samples(samples_and_rejects)
    annotated = samples.filter("drawing IS NOT NULL")
    save_all(
        output,
        boxes=detection.explode_region_boxes(samples, *_SAMPLE_KEY).withColumnRenamed(
            "region_no", "box_no"
        ),
        pictures=annotated.select(*_SAMPLE_KEY, "width", "height", "drawing.pixels"),
        skipped=detection.skipped_samples(samples),
        rejects=messages.sifted_rejects(samples_and_rejects),
    )
    box_cols = F.size("regions").alias(
        "box_count"
    ), detection.format_region_boxes().alias("boxes")
    return samples.filter(detection.is_ok()).select(
        *_SAMPLE_KEY, "changed_pixels", *box_cols
    )
