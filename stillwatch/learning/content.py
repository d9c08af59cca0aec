"""Distinguish vehicles and people from false positives caused by lighting, shadows and rain.

Objects are solid, high-contrast patches, whereas rain and glare are thin and shadows are faint.
The features therefore measure the contrast within sliding windows of several sizes. Each feature
is max-pooled over all positions, so one model can classify both whole frames and crops.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.detector import Frame, Measure
from stillwatch.learning import classifier
from stillwatch.operators.frames import measure_frames
from stillwatch.runtime import materialize

LABELS = ("nothing", "person", "vehicle")

# Sliding window sizes as (height, width) in pixels, and contrast thresholds in gray levels.
WINDOW_SIZES = ((5, 5), (9, 4), (13, 5), (8, 10), (12, 10), (12, 16))
CONTRAST_THRESHOLDS = (30, 55)


def classify_frames(
    matched_df: DataFrame, labels_df: DataFrame, train_before: datetime, output: str
) -> DataFrame:
    """Classify each frame with a model trained on the labeled frames before ``train_before``.

    Later labels are held out and used only for the ``report`` written alongside the model.
    """
    feature_measure = Measure(
        "array<double>", lambda frame: extract_patch_features(compute_contrast(frame))
    )
    features_df = measure_frames(matched_df, features=feature_measure).select(
        "image_id", "ts", "features"
    )
    is_train = (F.col("ts") < train_before) & F.col("seen").isin(*LABELS)
    labeled_df = features_df.join(labels_df, "image_id", "left")
    frames_df = materialize(
        labeled_df.withColumn("trained_on", F.coalesce(is_train, F.lit(False)))
    )
    model = train_random_forest(frames_df.filter("trained_on"), output)
    predictions_df = predict(
        frames_df.select("image_id", "trained_on", "seen", "features"), model
    )
    classifier.report_recall(
        predictions_df.filter("NOT trained_on"), "seen", LABELS, output
    )
    return predictions_df


def train_random_forest(train_df: DataFrame, output: str) -> classifier.Model | None:
    """Train a random forest to predict the ``seen`` label from ``features``."""
    # Bootstrapping would depend on row order, so trees differ only by feature subsampling.
    estimator = RandomForestClassifier(
        numTrees=30, maxDepth=5, minInstancesPerNode=3, bootstrap=False, seed=1
    )
    return classifier.train_classifier(estimator, train_df, "seen", LABELS, output)


def predict(df: DataFrame, model: classifier.Model | None) -> DataFrame:
    """Replace ``features`` with the ``predicted`` label and its ``confidence``."""
    argmax_position = F.expr(
        "int(array_position(probabilities, array_max(probabilities)))"
    )
    return (
        classifier.with_probabilities(df, model, LABELS)
        .withColumn("predicted", F.element_at(F.lit(list(LABELS)), argmax_position))
        .withColumn("confidence", F.array_max("probabilities"))
        .drop("probabilities")
    )


def compute_contrast(frame: Frame) -> np.ndarray:
    """Subtract the background and the global illumination shift from the unblurred grayscale frame."""
    return frame.gray.astype(np.int32) - frame.background - int(frame.light_shift)


def extract_patch_features(contrast: np.ndarray) -> list[float]:
    """Return the maximum window mean of raw and thresholded light and dark contrast.

    One set of features is computed for each of the `WINDOW_SIZES`.
    """
    channels = [contrast, -contrast]
    channels += [
        channel > threshold for channel in channels for threshold in CONTRAST_THRESHOLDS
    ]
    # The integral image may overflow on a very large frame, but its differences remain correct.
    integral = np.zeros(
        (len(channels), contrast.shape[0] + 1, contrast.shape[1] + 1), np.int32
    )
    integral[:, 1:, 1:] = channels
    integral = integral.cumsum(axis=1, dtype=np.int32).cumsum(axis=2, dtype=np.int32)
    features = []
    for window_height, window_width in WINDOW_SIZES:
        height = min(window_height, contrast.shape[0])
        width = min(window_width, contrast.shape[1])
        strip_sums = integral[:, height:] - integral[:, :-height]
        window_sums = strip_sums[:, :, width:] - strip_sums[:, :, :-width]
        features += (
            window_sums.max(axis=(1, 2)) / (window_height * window_width)
        ).tolist()
    return features
