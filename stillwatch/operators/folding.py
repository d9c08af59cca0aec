"""Stream each group's sorted rows through a Python function without buffering the whole group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_BATCH_ROWS = 64
_MAX_BATCH_BYTES = 2**20


def fold_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fold: Callable[[Iterator[dict]], Iterable[dict]],
    returns: str,
) -> DataFrame:
    """Apply ``fold`` to each sorted group and return the rows it yields.

    Fields that are not in the ``returns`` schema are ignored. Spark sorts the groups and can spill
    them to disk, so unlike with ``applyInPandas``, memory usage does not depend on group size and
    the per-group overhead is negligible.
    """
    schema = StructType.fromDDL(returns)
    arrow_schema = to_arrow_schema(schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for start in range(0, len(batch), _MAX_BATCH_ROWS)
            for record in batch.slice(start, _MAX_BATCH_ROWS).to_pylist()
        )
        results = (
            row
            for _, group in groupby(records, itemgetter(*keys))
            for row in fold(group)
        )
        for chunk in batched(results, _MAX_BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_rows.mapInArrow(fold_partition, schema)


def fold_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fold: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    returns: str,
) -> DataFrame:
    """Like `fold_groups`, but pass each group as Arrow batch slices instead of individual rows.

    ``fold`` yields dicts with a list or array for each column in ``returns``. The key columns are
    added to the output automatically.
    """
    schema = StructType([*rows.select(*keys).schema, *StructType.fromDDL(returns)])
    arrow_schema = to_arrow_schema(schema)

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, pa.RecordBatch]]:
        for batch in batches:
            key_codes = [
                batch[key].dictionary_encode("encode").indices.to_numpy()
                for key in keys
            ]
            group_starts = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
            group_keys = batch.select(keys).take(group_starts).to_pylist()
            for group_key, (start, end) in zip(
                group_keys, pairwise([*group_starts, len(batch)])
            ):
                yield group_key, batch.slice(start, end - start)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for group_key, group_slices in groupby(split_by_key(batches), itemgetter(0)):
            for columns in fold(batch_slice for _, batch_slice in group_slices):
                num_rows = len(next(iter(columns.values())))
                columns |= {key: [value] * num_rows for key, value in group_key.items()}
                buffer.append(pa.RecordBatch.from_pydict(columns, arrow_schema))
                if (
                    buffered_bytes := buffered_bytes + buffer[-1].nbytes
                ) >= _MAX_BATCH_BYTES:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    # Set the partition count explicitly: images compress so well that AQE would coalesce partitions.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = rows.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys, *order
    )
    return sorted_rows.mapInArrow(fold_partition, schema)
