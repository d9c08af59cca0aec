"""Bounded work on Arrow batches of texts inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stillwatch.runtime import WIDE_ROW_DEFAULTS, apply_defaults

BLOCK_BYTES = 2**19
BLOCK_ROWS = 4096


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and the offsets at which they start and end."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `byte_view`, which does not copy the bytes either."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in each of several ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())


def blocks(
    values: pa.Array, size: int = BLOCK_BYTES, rows: int = BLOCK_ROWS
) -> Iterator[pa.Array]:
    """Consecutive slices of bounded size. A value beyond that size is a slice of its own."""
    offsets, start = to_byte_buffers(values)[1], 0
    while start < len(values):
        fitting = np.searchsorted(offsets, offsets[start] + size, "right") - 1 - start
        count = int(np.clip(fitting, 1, rows))
        yield values.slice(start, count)
        start += count


def block_udf(
    function: Callable[[pa.Array], pa.Array],
    returns: str,
    size: int = BLOCK_BYTES,
    rows: int = BLOCK_ROWS,
) -> Callable[[Column | str], Column]:
    """A UDF that calls a function on `blocks` of a column, in which nulls are empty.

    Unless the session's owner has chosen otherwise, the batches around those are kept small too.
    """
    apply_defaults(SparkSession.active(), WIDE_ROW_DEFAULTS)

    def apply(values: pa.Array) -> pa.Array:
        results = [
            function(block) for block in blocks(values.fill_null(""), size, rows)
        ]
        # Arrow would hold on to its peak for as long as the worker lives, idle or not.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    apply.__name__ = function.__name__
    # The mark keeps Spark from calling the function again for a filter on its result.
    return F.arrow_udf(apply, returns).asNondeterministic()


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """A matrix as a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(rows: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The inverse of `as_rows`."""
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    return rows.flatten().to_numpy().reshape(-1, width)


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *data: object
) -> Callable[[], T]:
    """Send plain data to each Python worker once, and keep what it builds for its later tasks."""
    shared = spark.sparkContext.broadcast({"data": data})

    def built() -> T:
        held = shared.value
        if "built" not in held:
            held["built"] = build(*held["data"])
        return held["built"]

    return built
