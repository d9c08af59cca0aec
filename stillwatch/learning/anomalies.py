"""Unsupervised detection of anomalous frames against a per-camera baseline."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.columns import evaluate_once
from stillwatch.functions.detector import Frame, Measure
from stillwatch.operators.frames import measure_frames
from stillwatch.operators.joins import Lookup
from stillwatch.runtime import materialize
from stillwatch.sources.store import save

GRID_ROWS, GRID_COLUMNS = 4, 6
ANOMALY_THRESHOLD = 4

# Prior for each cell: a pseudo-count of frames equal to the background, and a noise floor.
_PRIOR_FRAMES = 2
_NOISE_STDDEV = 3


def score_anomalies(matched_df: DataFrame, output: str) -> DataFrame:
    """Score each frame by the largest absolute z-score among its grid cells.

    The ``normal_looks`` table holds each camera's baseline: statistics of how each cell of a coarse
    grid differs from the background, corrected for global illumination. A vehicle therefore scores
    low on a busy road and high on a quiet lawn. Scoring is leave-one-out: each frame is excluded
    from its own baseline.
    """
    cells = range(GRID_ROWS * GRID_COLUMNS)
    cell_means_df = measure_frames(
        matched_df, look=Measure("array<double>", _cell_means)
    )
    cell_means_df = materialize(
        cell_means_df.select("image_id", "camera_id", "ts", "look")
    )
    baseline_df = cell_means_df.groupBy("camera_id").agg(
        F.count("*").alias("frames"),
        *(F.expr(f"sum(look[{cell}]) AS sum_{cell}") for cell in cells),
        *(F.expr(f"sum(pow(look[{cell}], 2)) AS squares_{cell}") for cell in cells),
    )
    baseline_lookup = Lookup(save(baseline_df, f"{output}/normal_looks"), "camera_id")
    z_scores = F.expr(f"array({', '.join(map(_z_score_sql, cells))})")
    argmax_expr = "(array_position(scores, score) - 1)"
    return (
        baseline_lookup.join(cell_means_df)
        .withColumn("scores", evaluate_once(z_scores))
        .selectExpr(
            "image_id",
            "camera_id",
            "ts",
            "array_max(scores) AS score",
            f"int({argmax_expr} % {GRID_COLUMNS}) AS cell_x",
            f"int({argmax_expr} div {GRID_COLUMNS}) AS cell_y",
            f"score > {ANOMALY_THRESHOLD} AS unusual",
        )
    )


def _cell_means(frame: Frame) -> np.ndarray:
    height, width = frame.relit_change.shape
    row_edges = np.arange(GRID_ROWS + 1) * height // GRID_ROWS
    col_edges = np.arange(GRID_COLUMNS + 1) * width // GRID_COLUMNS
    sums = np.add.reduceat(
        np.add.reduceat(frame.relit_change, row_edges[:-1]), col_edges[:-1], axis=1
    )
    return (sums / np.outer(np.diff(row_edges), np.diff(col_edges))).ravel()


def _z_score_sql(cell: int) -> str:
    value = f"look[{cell}]"
    baseline_count = f"(frames - 1 + {_PRIOR_FRAMES})"
    mean = f"(sum_{cell} - {value}) / {baseline_count}"
    variance = f"(squares_{cell} - pow({value}, 2)) / {baseline_count} - pow({mean}, 2)"
    return f"abs({value} - {mean}) / sqrt({variance} + {_NOISE_STDDEV**2})"
