"""Consume the topic in scheduled batch reads that resume from committed offsets."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.operators.joins import Lookup
from stillwatch.operators.messages import RECORD_COLUMNS, decode_messages
from stillwatch.runtime import materialize
from stillwatch.sources.store import AppendOnlyTable, SnapshotTable

_POSITIONS_SCHEMA = "partition_no int, position bigint"


class TopicConsumer:
    """Maintains the ``records`` table and ``positions``, the last consumed offset per partition."""

    def __init__(self, spark: SparkSession, output: str):
        self.records = AppendOnlyTable(spark, f"{output}/records")
        self.positions = SnapshotTable(spark, f"{output}/positions")

    def read_until(self, topic_df: DataFrame, day: date) -> None:
        """Consume each partition up to the last offset appended by the end of ``day`` (UTC).

        Records are stored raw, with ``read_date`` and, if malformed, an ``error``.
        Nothing is consumed if that day or a later one has already been read.
        """
        self._store_positions()
        if day.toordinal() > max(self.records.versions(), default=0):
            decoded_df = decode_messages(self._unread(topic_df, day), "flag")
            records_df = decoded_df.select(
                *RECORD_COLUMNS, "error", F.lit(day).alias("read_date")
            )
            self.records.write(records_df, day.toordinal())
            self._store_positions()

    def _unread(self, topic_df: DataFrame, day: date) -> DataFrame:
        end_offsets_df = (
            topic_df.filter(
                F.col("appended_at") <= datetime.combine(day, time.max, UTC)
            )
            .groupBy("partition_no")
            .agg(F.max("log_offset").alias("end_offset"))
        )
        offset_ranges_df = end_offsets_df.join(
            self.positions.read(schema=_POSITIONS_SCHEMA), "partition_no", "left"
        )
        unread_df = (
            Lookup(materialize(offset_ranges_df), "partition_no")
            .join(topic_df)
            .filter(
                "log_offset <= end_offset AND (position IS NULL OR log_offset > position)"
            )
        )
        # Compute time bounds from the narrow columns so the scan can skip other days' messages.
        append_times_df = unread_df.selectExpr("unix_micros(appended_at) AS at")
        bounds = append_times_df.agg(F.min("at"), F.max("at")).first()
        min_ts, max_ts = (
            F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds
        )
        return unread_df.filter(F.col("appended_at").between(min_ts, max_ts))

    def _store_positions(self) -> None:
        """Commit offsets for all stored records, recovering from a crash between the two writes."""
        for version in sorted(
            set(self.records.versions()) - set(self.positions.versions())
        ):
            consumed_df = self.records.read_version(version).selectExpr(
                "partition_no", "log_offset"
            )
            offsets_df = self.positions.read(schema=_POSITIONS_SCHEMA).union(
                consumed_df
            )
            latest_df = offsets_df.groupBy("partition_no").agg(
                F.max("position").alias("position")
            )
            self.positions.write(latest_df, version)
