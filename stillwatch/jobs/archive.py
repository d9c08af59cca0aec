"""A deduplicated, date-partitioned archive of frames and their image payloads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.functions.columns import byte_count
from stillwatch.functions.times import utc_date
from stillwatch.operators.sampling import MESSAGE_TIEBREAKERS, sample_latest
from stillwatch.operators.sessions import (
    GAP,
    MAX_DURATION,
    attach_sessions,
    capped_sessions,
)
from stillwatch.runtime import WIDE_ROW_DEFAULTS, apply_defaults, materialize
from stillwatch.sources.store import DatePartitionedTable, distinct_values

FRAME_KEY = ["camera_id", "ts", "frame_id"]

_DEDUP_COLUMNS = ("partition_no", "log_offset", "frame_rate", "movement", "payload")


class FrameArchive:
    """The ``archive`` table under an output folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, output: str):
        apply_defaults(spark, WIDE_ROW_DEFAULTS)
        self.table = DatePartitionedTable(
            spark, f"{output}/archive", FRAME_KEY, "frame_date"
        )

    def add(self, messages: DataFrame, version: int) -> None:
        """Idempotently upsert valid messages, reading only the affected date partitions.

        Among duplicates, the record with the highest (partition, offset) is kept, and ``copies``
        holds the total number of occurrences.
        """
        frames = messages.selectExpr(*FRAME_KEY, "1L AS copies", *_DEDUP_COLUMNS)
        existing_dates = set(self.table.dates())
        combined = frames
        if existing_dates:
            existing_dates &= set(
                distinct_values(frames.select(utc_date("ts").alias("day")), "day")
            )
        for day in map(self.table.on, sorted(existing_dates)):
            if day.versions(before=version):
                combined = combined.union(
                    day.find(frames, before=version).select(frames.columns)
                )
        merged = combined.groupBy(*FRAME_KEY).agg(
            F.sum("copies").alias("copies"),
            F.max(F.struct(*_DEDUP_COLUMNS)).alias("copy"),
        )
        day = utc_date("ts").alias("frame_date")
        payload_size = byte_count("copy.payload")
        upserts = merged.select(
            *FRAME_KEY, day, "copies", "copy.*", payload_size.alias("payload_bytes")
        )
        self.table.write(upserts, version)

    def prune(
        self, before: date, gap: int = GAP, max_duration: int = MAX_DURATION
    ) -> DataFrame:
        """Delete frames dated before ``before`` that are flagged still and in no capped session.

        These frames are identified without reading payloads. Each affected date partition is
        rewritten without them, leaving its older folders unreferenced. Returns ``kept`` and
        ``deleted`` frame counts and their byte totals per camera and date.
        """
        frames = self.table.read().select(
            *FRAME_KEY, *MESSAGE_TIEBREAKERS[1:], "movement", "payload_bytes"
        )
        frames = materialize(frames.withColumn("frame_date", utc_date("ts")))
        sessions = capped_sessions(
            sample_latest(frames, MESSAGE_TIEBREAKERS), gap, max_duration
        )
        still_frames = frames.filter(
            ~F.col("movement") & (F.col("frame_date") < F.lit(before))
        )
        in_session = attach_sessions(still_frames.select(FRAME_KEY), sessions)
        to_delete = materialize(still_frames.join(in_session, FRAME_KEY, "left_anti"))
        for day in distinct_values(to_delete, "frame_date"):
            self.table.on(day).compact(
                without=to_delete.filter(F.col("frame_date") == day)
            )

        group_cols = ("camera_id", "frame_date")
        retained = self.table.read().selectExpr(
            *group_cols, "1 AS kept", "payload_bytes AS kept_bytes"
        )
        deleted = to_delete.selectExpr(
            *group_cols, "1 AS deleted", "payload_bytes AS freed_bytes"
        )
        totals = (
            F.sum(c).alias(c) for c in ("kept", "deleted", "kept_bytes", "freed_bytes")
        )
        return (
            retained.unionByName(deleted, True)
            .fillna(0)
            .groupBy(*group_cols)
            .agg(*totals)
        )
