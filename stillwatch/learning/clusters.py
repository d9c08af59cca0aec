"""Cluster cameras with similar behavior."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.runtime import materialize, run_concurrently

_NUM_RESTARTS = 3


def with_cluster(
    df: DataFrame, feature_cols: Sequence[str], num_clusters: int
) -> DataFrame:
    """Add a ``cluster`` column using k-means on features standardized to mean 0 and variance 1.

    A single run can converge to a poor local optimum, so the lowest-cost of several is used.
    """
    df = materialize(df)
    stats_exprs = (
        f"struct(avg({c}), if(min({c}) < max({c}), stddev_pop({c}), 0))"
        for c in feature_cols
    )
    row_count, *feature_stats = df.selectExpr("count(*)", *stats_exprs).first()
    if not row_count:
        return df.withColumn("cluster", F.lit(0))
    scaled_cols = [
        (F.col(col_name) - mean) / stddev if stddev else F.lit(0.0)
        for col_name, (mean, stddev) in zip(feature_cols, feature_stats, strict=True)
    ]
    features_df = df.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    estimators = (
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
        )
        for seed in range(_NUM_RESTARTS)
    )
    models = run_concurrently(
        *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
