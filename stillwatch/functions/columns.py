"""General helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def evaluate_once(value: Column) -> Column:
    """The value as a column that is computed exactly once per row.

    Catalyst copies a plain column's expression into the filters and lambdas that use it. It
    leaves a generator's output alone, and this generator yields one row for each input row.
    """
    return F.explode(F.array(value))


def explode_literals(values: Iterable[int]) -> Column:
    """One output row for each of a few fixed settings."""
    return F.explode(F.lit(list(values)))


def sha256(data: Column | str) -> Column:
    return F.sha2(data, 256)


def byte_count(data: Column | str) -> Column:
    return F.octet_length(data).cast("bigint")


def byte_slices(data: str, offsets: str, length: int | str) -> Column:
    """The pieces of a binary column that start at each of an array of offsets, counted from 0."""
    # The outer lambda takes the bytes out of the row once, and not once for each piece.
    pieces = f"transform({offsets}, at -> substr(bytes, int(at) + 1, int({length})))"
    return F.expr(f"transform(array({data}), bytes -> {pieces})[0]")


def arrow_batched_udf(function: Callable, returns: str) -> Callable[..., Column]:
    """A function of one picture or file, as a UDF that is fed in Arrow batches.

    This suits values so large that the array work within one dwarfs the loop over them. A null
    argument gives a null result without a call.
    """
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns, strict=True))
        return pa.array(
            (None if None in row else function(*row) for row in rows), arrow_type
        )

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, spark_type)


def rebatch(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """A task's Arrow batches, gathered into tables of about the given number of rows."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= rows:
            yield pa.Table.from_batches(held)
            held, count = [], 0
    if count:
        yield pa.Table.from_batches(held)
