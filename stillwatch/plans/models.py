"""Machine learning jobs over the camera fleet's tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.learning import objects
from stillwatch.learning.anomalies import score_anomalies
from stillwatch.learning.clusters import with_cluster
from stillwatch.learning.content import classify_frames
from stillwatch.learning.flags import predict_flags
from stillwatch.operators.sessions import run_sessions
from stillwatch.plans.archive import matched_images
from stillwatch.plans.history import log_samples
from stillwatch.runtime import materialize, resolve_output_folder
from stillwatch.sources.tables import read_table

TRAIN_BEFORE = datetime(2025, 3, 24, tzinfo=UTC)
"""Train/test cutoff: labels and flags at or after this time are held out for evaluation."""

CAMERA_CLUSTERS = 4


def learn_frame_content(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Classify each image as vehicle, person or nothing with a model trained on manual labels."""
    images_df = matched_images(spark, data_dir)
    labels_df = read_table(spark, data_dir, "frame_labels")
    return classify_frames(
        images_df, labels_df, train_before, resolve_output_folder(spark, output)
    )


def object_detection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: datetime = TRAIN_BEFORE,
    saved_model: str | None = None,
) -> DataFrame:
    """Return the bounding box and class of each vehicle and person in images with motion.

    If no ``saved_model`` path is given, train a model on the annotated boxes and save it.
    """
    candidates_df = objects.extract_object_candidates(matched_images(spark, data_dir))
    if saved_model:
        return objects.detect_objects(
            candidates_df, objects.load_object_model(saved_model)
        )
    candidates_df = materialize(candidates_df)
    annotations_df = read_table(spark, data_dir, "frame_boxes")
    train_df = candidates_df.filter(F.col("ts") < train_before)
    model = objects.train_object_model(
        train_df, annotations_df, resolve_output_folder(spark, output)
    )
    return objects.detect_objects(candidates_df, model)


def learn_missing_flags(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Impute missing motion flags for samples with a model trained only on image sizes."""
    entries_df = read_table(spark, data_dir, "frame_log")
    return predict_flags(entries_df, train_before, resolve_output_folder(spark, output))


def learn_scene_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score how anomalous each image is for its camera and locate the anomaly in the frame."""
    return score_anomalies(
        matched_images(spark, data_dir), resolve_output_folder(spark, output)
    )


def cluster_cameras(
    spark: SparkSession, data_dir: str, num_clusters: int = CAMERA_CLUSTERS
) -> DataFrame:
    """Cluster cameras by share of moving samples, session frequency and mean session duration."""
    samples_df = log_samples(spark, data_dir)
    feature_exprs = {
        "moving_share": "count_if(movement) / count(ts)",
        "session_share": "count(duration) / count(ts)",
        "log_duration": "log1p(avg(duration))",
    }
    features_df = (
        samples_df.unionByName(run_sessions(samples_df), allowMissingColumns=True)
        .groupBy("camera_id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in feature_exprs.items()))
        .filter("log_duration IS NOT NULL")
    )
    return with_cluster(features_df, list(feature_exprs), num_clusters)
