"""Impute motion flags from payload sizes, since frames that contain objects compress less well."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.times import HOUR, time_bucket
from stillwatch.learning import classifier
from stillwatch.operators.joins import Lookup
from stillwatch.operators.sampling import ENTRY_TIEBREAKERS, sample_latest
from stillwatch.runtime import materialize

FLAG_CLASSES = (False, True)

# Sizes are log-scaled in steps of 0.1%. Differences are clipped at 10%, as larger ones add no signal.
_LOG_SIZE_EXPR = "floor(1000 * ln(greatest(payload_bytes, 1)))"
_MAX_DIFFERENCE = 100
_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)


def predict_flags(
    entries_df: DataFrame, train_before: datetime, output: str
) -> DataFrame:
    """Predict the motion probability of samples with no flag or at or after ``train_before``.

    The remaining samples train the model, and samples without a payload size are ignored. Later
    flags are held out and used only for the ``report`` written alongside the model.
    """
    is_train = F.isnotnull("movement") & (F.col("ts") < train_before)
    samples_df = materialize(_build_sample_features(entries_df))
    estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-3)
    model = classifier.train_classifier(
        estimator, samples_df.filter(is_train), "movement", FLAG_CLASSES, output
    )
    predictions_df = classifier.with_probabilities(
        samples_df.filter(~is_train), model, FLAG_CLASSES
    ).selectExpr(
        "camera_id",
        "ts",
        "movement",
        "probabilities[1] AS probability",
        "probability >= 0.5 AS predicted",
    )
    classifier.report_recall(predictions_df, "movement", FLAG_CLASSES, output)
    return predictions_df


def _build_sample_features(entries_df: DataFrame) -> DataFrame:
    """Build features from own and neighboring log sizes, relative to the camera's 10th percentile."""
    log_sizes_df = entries_df.selectExpr(
        *("camera_id", "ts", *ENTRY_TIEBREAKERS, "movement"),
        f"if(payload_bytes IS NULL, NULL, {_LOG_SIZE_EXPR}) AS level",
    )
    samples_df = sample_latest(
        log_sizes_df,
        ENTRY_TIEBREAKERS,
        summaries=[F.avg("level").alias("second_level")],
    )
    samples_df = samples_df.select(
        "camera_id", "ts", "movement", "level", "second_level"
    )
    samples_df = materialize(samples_df.filter("level IS NOT NULL"))
    # ``level`` has low cardinality, so exact percentiles need little memory for any camera.
    percentiles_df = (
        samples_df.groupBy("camera_id")
        .agg(F.percentile("level", [0.1, 0.5, 0.9]).alias("at"))
        .selectExpr("camera_id", "at[0] AS small", "at[1] AS typical", "at[2] AS large")
    )
    hourly_window = "PARTITION BY camera_id, hour ORDER BY ts"
    neighbor_exprs = (
        f"lead(second_level, {offset}, second_level) OVER ({hourly_window})"
        for offset in _NEIGHBOUR_OFFSETS
    )
    feature_exprs = (
        f"least(greatest({size_expr} - small, -{_MAX_DIFFERENCE}), {_MAX_DIFFERENCE})"
        for size_expr in ("level", "second_level", *neighbor_exprs, "typical", "large")
    )
    return (
        Lookup(materialize(percentiles_df), "camera_id")
        .join(samples_df.withColumn("hour", time_bucket("ts", HOUR)))
        .selectExpr(
            "camera_id",
            "ts",
            "movement",
            f"array({', '.join(feature_exprs)}) AS features",
        )
    )
