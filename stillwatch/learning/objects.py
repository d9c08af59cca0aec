"""Detect and classify vehicles and people in frames with motion.

Candidates are solid, high-contrast patches. They are extracted before blurring, which would
double the width of a person. A random forest then classifies or rejects each candidate.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.detector import Frame, Measure
from stillwatch.functions.regions import find_regions
from stillwatch.learning import classifier
from stillwatch.learning.content import (
    LABELS,
    compute_contrast,
    extract_patch_features,
    predict,
    train_random_forest,
)
from stillwatch.operators.frames import measure_frames

logger = logging.getLogger(__name__)

OBJECT_CONTRAST_THRESHOLD = 40
MIN_MATCH_OVERLAP = 0.4
"""Minimum intersection over union (IoU) for a candidate to match a ground-truth box."""

_CANDIDATE_TYPE = "struct<x: int, y: int, w: int, h: int, features: array<double>>"


def extract_object_candidates(matched_df: DataFrame) -> DataFrame:
    """Return one row per candidate in frames with motion, with its bounding box and ``features``."""
    measured_df = measure_frames(
        matched_df,
        candidates=Measure(f"array<{_CANDIDATE_TYPE}>", _find_frame_candidates),
    )
    return measured_df.selectExpr("image_id", "camera_id", "ts", "inline(candidates)")


def train_object_model(
    candidates_df: DataFrame, annotations_df: DataFrame, output: str
) -> classifier.Model | None:
    """Train on the candidates in images with annotated ``boxes``. Returns None if there are none."""
    intersection_expr = """greatest(least(x + w, b.x + b.w) - greatest(x, b.x), 0)
                * greatest(least(y + h, b.y + b.h) - greatest(y, b.y), 0)"""
    valid_boxes_expr = (
        f"filter(boxes, b -> b.seen IN {LABELS[1:]} AND b.w > 0 AND b.h > 0)"
    )
    iou_expr = f"({intersection_expr}) / (w * h + b.w * b.h - {intersection_expr})"
    best_match = F.array_max(
        F.expr(
            f"transform({valid_boxes_expr}, b -> struct({iou_expr} AS overlap, b.seen))"
        )
    )
    label = F.when(
        best_match["overlap"] >= MIN_MATCH_OVERLAP, best_match["seen"]
    ).otherwise(LABELS[0])
    train_df = candidates_df.join(
        annotations_df.filter("boxes IS NOT NULL"), "image_id"
    )
    return train_random_forest(train_df.select("features", label.alias("seen")), output)


def load_object_model(path: str) -> classifier.Model:
    """Load a model saved by `train_object_model`."""
    return RandomForestClassificationModel.load(path)


def detect_objects(
    candidates_df: DataFrame, model: classifier.Model | None
) -> DataFrame:
    """Return the candidates classified as objects, with their class. Touching objects share a box."""
    if model is None:
        logger.warning(
            "there is neither a saved model nor a drawn box, so no object can be found"
        )
    objects_df = predict(candidates_df, model).filter(F.col("predicted") != LABELS[0])
    return objects_df.withColumnRenamed("predicted", "object_class")


def _find_frame_candidates(frame: Frame) -> list[tuple]:
    if not frame.mask.any():
        return []
    contrast = compute_contrast(frame)
    foreground = np.abs(contrast) > OBJECT_CONTRAST_THRESHOLD
    # Erode with a 2x2 kernel to remove rain streaks.
    eroded = (
        foreground[1:, 1:]
        & foreground[1:, :-1]
        & foreground[:-1, 1:]
        & foreground[:-1, :-1]
    )
    candidates = []
    for x, y, eroded_w, eroded_h, area in find_regions(eroded):
        w, h = eroded_w + 1, eroded_h + 1
        shape_features = [w, h, w / h, area / (w * h)]
        candidates.append(
            (
                x,
                y,
                w,
                h,
                shape_features + extract_patch_features(contrast[y : y + h, x : x + w]),
            )
        )
    return candidates
