"""Serialize samples into binary arrays to avoid per-row overhead in stateful operators.

State is keyed by camera, so all of a camera's samples are shuffled to one task. There is at most
one sample per second of event time, but a micro-batch can span days after a backlog. Once packed,
a day of the busiest camera takes a few rows, about 2 MB, and milliseconds to process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stillwatch.functions.columns import rebatch

_MAX_BATCH_SAMPLES = 1_000_000


def pack_samples(samples: DataFrame, *tiebreakers: str) -> DataFrame:
    """Serialize each camera's samples into ``packed`` within each partition, without a shuffle."""
    columns = ["at", *tiebreakers, "moving"]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, _MAX_BATCH_SAMPLES):
            cameras = chunk["camera_id"].combine_chunks().dictionary_encode()
            camera_indices = cameras.indices.to_numpy()
            values = np.column_stack([chunk[name].to_numpy() for name in columns])
            groups = np.split(
                values[camera_indices.argsort()],
                np.bincount(camera_indices).cumsum()[:-1],
            )
            packed = [group.tobytes() for group in groups]
            yield pa.record_batch({"camera_id": cameras.dictionary, "packed": packed})

    projected = samples.selectExpr(
        "camera_id",
        "unix_micros(ts) AS at",
        *tiebreakers,
        "coalesce(movement, false) AS moving",
    )
    return projected.mapInArrow(pack_partition, "camera_id string, packed binary")


def unpack_samples(
    chunks: Iterable[pd.DataFrame], num_tiebreakers: int, earlier: bytes = b""
) -> np.ndarray:
    """Deserialize samples into sorted int64 rows of (timestamp, tiebreakers..., motion flag)."""
    packed = earlier + b"".join(blob for chunk in chunks for blob in chunk["packed"])
    samples = np.frombuffer(packed, np.int64).reshape(-1, num_tiebreakers + 2)
    return samples[np.lexsort(samples[:, :-1].T[::-1])]
