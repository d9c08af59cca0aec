"""Ingestion stage of every watermarked job. Captures rows the watermark would silently drop."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.runtime import cached, run_concurrently
from stillwatch.sources.store import SnapshotTable
from stillwatch.streaming.counters import add_to_counters
from stillwatch.streaming.job import LiveJob

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

_COUNTS_SCHEMA = "late_frames bigint, untimed bigint, second_max bigint"


def ingest_stream(
    job: LiveJob,
    source: DataFrame,
    prepare: Transform,
    schema: str,
    lateness: int,
    **side_outputs: Transform,
) -> DataFrame:
    """Apply ``prepare`` to each micro-batch and return the on-time frames as a watermarked stream.

    Frames more than ``lateness`` seconds behind the maximum event time of earlier batches, across
    all cameras, are routed to the ``late`` table. The single-row ``intake`` table counts late
    frames and rows with a null timestamp. ``side_outputs`` maps additional table names to
    transforms applied to each prepared batch.
    """
    counts_table = SnapshotTable(job.spark, job.path("intake"))

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        previous_counts = counts_table.read(
            before=batch_id, schema=_COUNTS_SCHEMA
        ).first()
        seconds_behind = F.lit(
            previous_counts and previous_counts.second_max
        ) - F.unix_seconds("ts")
        is_late = F.coalesce(seconds_behind > lateness, F.lit(False))
        with cached(prepare(batch)) as frames:
            batch_counts = frames.agg(
                F.count_if(is_late).alias("late_frames"),
                F.count_if(F.isnull("ts")).alias("untimed"),
                F.max(F.unix_seconds("ts")).alias("second_max"),
            )
            late_frames = frames.filter(is_late).withColumn(
                "seconds_behind", seconds_behind
            )
            late_frames, *_ = run_concurrently(
                partial(job.log("late").write, late_frames, batch_id),
                partial(
                    job.pass_on,
                    "frames",
                    frames.filter(F.isnotnull("ts") & ~is_late),
                    batch_id,
                ),
                partial(add_to_counters, counts_table, batch_counts, batch_id),
                *(
                    partial(job.log(name).write, side_outputs[name](frames), batch_id)
                    for name in side_outputs
                ),
            )
        if previous_counts and (late_count := late_frames.count()):
            logger.warning(
                "%d frames came too late and are in %s", late_count, job.path("late")
            )

    job.add("intake", source.writeStream.foreachBatch(ingest_batch))
    return job.with_watermark(job.log("frames").watch(schema), lateness)


def get_ingest_counts(job: LiveJob) -> dict[str, int]:
    """Return the job's cumulative ``late_frames`` and ``untimed`` (null timestamp) counts."""
    counts = (
        SnapshotTable(job.spark, job.path("intake")).read(schema=_COUNTS_SCHEMA).first()
    )
    return {name: counts[name] if counts else 0 for name in ("late_frames", "untimed")}
