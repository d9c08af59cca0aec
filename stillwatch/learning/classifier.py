"""Train, save, apply and evaluate a classifier over a ``features`` array column."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.columns import evaluate_once
from stillwatch.sources.store import save

logger = logging.getLogger(__name__)

Model = ProbabilisticClassificationModel


def train_classifier(
    estimator: ProbabilisticClassifier,
    train_df: DataFrame,
    label_col: str,
    classes: Sequence,
    output: str,
) -> Model | None:
    """Fit a model, save it in a new directory under ``models``, and return the reloaded model.

    Class weights are balanced, so each class has the same total weight. Returns None if the
    training set is empty.
    """
    label_index = (
        F.array_position(F.lit(list(classes)), F.col(label_col)).cast("int") - 1
    )
    class_counts = dict(train_df.groupBy(label_index).count().collect())
    if not class_counts:
        return None
    class_weights = [
        max(class_counts.values()) / class_counts.get(i, 1) for i in range(len(classes))
    ]
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    weighted_df = train_df.select(
        array_to_vector(F.col("features")).alias("features"),
        label_index.cast("double").alias("label", metadata=label_metadata),
        F.get(F.lit(class_weights), label_index).alias("weight"),
    )
    model = estimator.fit(weighted_df, {estimator.weightCol: "weight"})
    path = f"{output}/models/{uuid.uuid4().hex}"
    model.save(path)
    logger.info("model of %d examples saved in %s", sum(class_counts.values()), path)
    return type(model).load(path)


def with_probabilities(
    df: DataFrame, model: Model | None, classes: Sequence
) -> DataFrame:
    """Replace ``features`` with ``probabilities``. Without a model, the first class gets 1.0."""
    if model is None:
        default_probabilities = [1.0] + [0.0] * (len(classes) - 1)
        return df.drop("features").withColumn(
            "probabilities", F.lit(default_probabilities)
        )
    scored_df = model.transform(
        df.withColumn("features", array_to_vector(F.col("features")))
    )
    probabilities = evaluate_once(vector_to_array(F.col("probability"))).alias(
        "probabilities"
    )
    return scored_df.select(*df.drop("features").columns, probabilities)


def report_recall(
    holdout_df: DataFrame, label_col: str, classes: Sequence, output: str
) -> None:
    """Save and log ``report``: per-class recall, with overall accuracy in the null-class row."""
    report_df = (
        holdout_df.filter(F.col(label_col).isin(list(classes)))
        .selectExpr(f"{label_col} AS class", f"int(predicted = {label_col}) AS correct")
        .rollup("class")
        .agg(F.count("*").alias("examples"), F.avg("correct").alias("recall"))
    )
    for row in save(report_df, f"{output}/report").collect():
        logger.info("held out in %s: %s", output, row.asDict())
