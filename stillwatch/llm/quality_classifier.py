"""Score document quality with boosted trees trained on text statistics."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.llm.batches import list_array_to_matrix, matrix_to_list_array, block_udf
from stillwatch.llm.boosting import BoostingParams, BoostedTrees, fit_boosted_trees
from stillwatch.llm.text_statistics import STATISTICS, compute_text_statistics
from stillwatch.llm.training_sample import sample_doc_ids
from stillwatch.runtime import materialize

MAX_TRAINING_ROWS = 50_000


def classify_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Train on ``labels_df`` (``doc_id``, ``quality``) and return ``doc_id`` and ``score`` per row.

    The score is the probability of quality 1 and depends only on the full text, which is read once.
    Null text is treated as empty, and duplicate rows are each scored. See `train_quality_model`
    for how labels are handled.
    """
    features_df = materialize(extract_quality_features(docs_df))
    model = train_quality_model(
        features_df, labels_df, max_training_rows, boosting_params
    )
    return score_quality(features_df, model)


def extract_quality_features(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the `STATISTICS` feature array for each document."""

    def compute_features(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(compute_text_statistics(texts))

    statistics = block_udf(compute_features, "array<float>", size=2**18)("text")
    return docs_df.select("doc_id", statistics.alias("statistics"))


def train_quality_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit boosted trees on up to ``max_training_rows`` labelled documents, sampled by id hash.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Conflicting labels
    resolve to the lower value. With no valid labels, the model scores every document 0.5.
    """
    valid_labels_df = (
        labels_df.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    valid_labels_df = materialize(
        valid_labels_df.join(features_df, "doc_id", "left_semi")
    )
    sampled_labels_df = valid_labels_df.join(
        sample_doc_ids(valid_labels_df, max_training_rows), "doc_id"
    )
    sample = features_df.join(F.broadcast(sampled_labels_df), "doc_id").groupBy(
        "priority", "doc_id", "label"
    )
    sample = (
        sample.agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("priority")
    )
    feature_matrix = list_array_to_matrix(sample["statistics"], len(STATISTICS))
    return fit_boosted_trees(
        feature_matrix, sample["label"].to_numpy(), boosting_params
    )


def score_quality(features_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row produced by `extract_quality_features`."""

    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(
            model.probability(list_array_to_matrix(statistics, len(STATISTICS)))
        )

    return features_df.select("doc_id", score("statistics").alias("score"))
