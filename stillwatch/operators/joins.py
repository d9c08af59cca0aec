"""Joins and aggregations on skewed data, where one key may hold a large share of all rows."""

from __future__ import annotations

from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

BROADCAST_LIMIT_SETTING = "spark.stillwatch.broadcastLimitBytes"
BROADCAST_LIMIT = 64 * 2**20
ROWS_PER_SALT = 1_000

_BYTES_PER_FIELD = 24
_MAX_HOT_KEYS = 1_000


class Lookup:
    """A lookup table that grows with the input and is joined to a much larger fact table.

    Its size is estimated once from the data, because size on disk is a poor predictor of image
    size in memory. A small table is broadcast. Otherwise a salted sort-merge join is used: facts
    with hot keys are spread over several salt values, and the matching lookup rows are
    replicated for each salt.

    Hot keys are detected by counting the facts. If the facts are expensive to compute or
    streaming, ``traffic`` can supply another DataFrame with the same hot keys. If they are cheap
    to shuffle, ``narrow_facts`` lowers the broadcast threshold to an eighth of the usual limit.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        traffic: DataFrame | None = None,
        narrow_facts: bool = False,
    ):
        self.rows = rows
        self.key = key
        self.traffic = traffic
        limit = int(
            rows.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT))
        )
        self.is_small = _estimate_size_bytes(rows) <= (
            limit // 8 if narrow_facts else limit
        )

    def with_traffic(self, traffic: DataFrame) -> Lookup:
        """Return a copy that detects hot keys from ``traffic``, reusing the size estimate."""
        lookup = copy(self)
        lookup.traffic = traffic
        return lookup

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, semi or anti join, with the facts on the left."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.key, how)
        if facts.isStreaming and self.traffic is None:
            return facts.join(self.rows.hint("merge"), self.key, how)
        hot_keys = find_hot_keys(
            facts if self.traffic is None else self.traffic, self.key
        )
        facts, rows = (
            with_salt_count(side, hot_keys, self.key) for side in (facts, self.rows)
        )
        replicated = rows.withColumn("lane", F.expr("explode(sequence(0, lanes - 1))"))
        joined = with_salt(facts).join(
            replicated.hint("merge"), [self.key, "lane"], how
        )
        return joined.drop("lane", "lanes")


def find_hot_keys(
    rows: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return each ``hot_key`` with the number of salt values it needs (``lanes``).

    Only the 1,000 most frequent keys are candidates, so the result is safe to broadcast, and
    any other key accounts for less than 0.1% of the rows.
    """
    max_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent_keys = rows.groupBy(key).count().filter(F.col("count") > rows_per_salt)
    return (
        frequent_keys.orderBy(F.desc("count"), key)
        .limit(_MAX_HOT_KEYS)
        .selectExpr(
            f"{key} AS hot_key",
            f"int(least(ceil(count / {rows_per_salt}), {max_salts})) AS lanes",
        )
    )


def with_salt_count(rows: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Add ``lanes``, the salt count from `find_hot_keys`, defaulting to 1 for all other keys."""
    joined = rows.join(F.broadcast(hot_keys), F.expr(f"{key} <=> hot_key"), "left")
    return joined.drop("hot_key").fillna(1, "lanes")


def with_salt(rows: DataFrame) -> DataFrame:
    """Add ``lane``, a salt in ``[0, lanes)`` that is deterministic across task retries."""
    hash_columns = _columns_of_type(rows, NumericType, TimestampType)
    return rows.withColumn("lane", F.pmod(F.hash(*hash_columns), "lanes"))


def _estimate_size_bytes(rows: DataFrame) -> int:
    row_bytes = sum(
        _estimate_field_bytes(F.col(field.name), field.dataType)
        for field in rows.schema
    )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_field_bytes(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType() | BinaryType():
            data_bytes = F.octet_length(value)
        case StructType():
            data_bytes = sum(
                _estimate_field_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType(elementType=NumericType()):
            data_bytes = 8 * F.array_size(value).cast("bigint")
        case ArrayType(elementType=element_type):
            zero = F.lit(0).cast("bigint")
            data_bytes = F.aggregate(
                value, zero, lambda acc, x: acc + _estimate_field_bytes(x, element_type)
            )
        case _:
            data_bytes = F.lit(0)
    return _BYTES_PER_FIELD + F.coalesce(data_bytes, F.lit(0)).cast("bigint")


def _columns_of_type(rows: DataFrame, *types: type) -> list[Column]:
    return [
        F.col(field.name) for field in rows.schema if isinstance(field.dataType, types)
    ]
