"""Replay a stored table through a streaming job, to backfill its tables or test settings."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.runtime import scratch_path
from stillwatch.sources.filesystem import Location
from stillwatch.sources.tables import read_table, table_path, watch_as
from stillwatch.sources.watching import batch_bytes
from stillwatch.streaming.job import LiveJob

# SQL expression that gives each table's original arrival order.
ARRIVAL_ORDER_BY_TABLE = {
    "frame_messages": "unix_micros(appended_at)",
    "frame_log": "unix_micros(arrived_at)",
    "frame_images": "image_id",
    "videos": "video_id",
}


class Replay:
    """Replay a table's ``rows`` unchanged as a ``stream``, split into slices by arrival order.

    Each slice is one micro-batch. By default the number of slices is the table size divided by
    `batch_bytes`, rounded up, with a minimum of two.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, table: str, slices: int | None = None
    ):
        sc = spark.sparkContext
        if slices is None:
            table_bytes = Location(sc, table_path(data_dir, table)).size()
            slices = max(2, math.ceil(table_bytes / batch_bytes(spark)))
        scratch_dir = Location(sc, scratch_path(spark))
        self._waiting = scratch_dir / "waiting"
        self._inbox = (scratch_dir / "inbox").make_folder()
        self.rows = read_table(spark, data_dir, table)
        self.stream = watch_as(spark, str(self._inbox), table, bounded=False)
        self._slice = _slice_label(self.rows, ARRIVAL_ORDER_BY_TABLE[table], slices)

    def lateness(self, frames: DataFrame | None = None) -> int:
        """Return the minimum watermark delay, in seconds, at which no rows are dropped.

        If the table has no event-time column ``ts``, pass its rows with one added as ``frames``.
        """
        timestamped = (self.rows if frames is None else frames).filter("ts IS NOT NULL")
        event_second = F.unix_seconds("ts")
        slice_ranges = sorted(
            timestamped.groupBy(self._slice)
            .agg(F.min(event_second), F.max(event_second))
            .collect()
        )
        running_max = accumulate((end for _, _, end in slice_ranges), max)
        return max(
            [
                0,
                *(
                    max_seen - start
                    for max_seen, (_, start, _) in zip(running_max, slice_ranges[1:])
                ),
            ]
        )

    def run(self, job: LiveJob) -> LiveJob:
        """Feed each slice to a job that reads the stream, then signal the end of the input.

        The job is stopped halfway through and restarted from its checkpoint.
        """
        if job.has_run():
            raise FileExistsError(
                f"{job.output} is in use; a replay needs a new output folder"
            )
        slice_names = self._write_slices()
        midpoint = len(slice_names) // 2
        for first, *rest in filter(
            None, (slice_names[:midpoint], slice_names[midpoint:])
        ):
            self._release(first)
            with job.running():
                job.drain()
                for name in rest:
                    self._release(name)
                    job.drain()
                if slice_names[-1] in (first, *rest):
                    job.end_input()
                    job.drain()
        return job

    def _release(self, slice_name: str) -> None:
        (self._waiting / slice_name).move_to(self._inbox / slice_name)

    def _write_slices(self) -> list[str]:
        self.rows.select("*", self._slice).write.partitionBy("slice").parquet(
            str(self._waiting)
        )
        slice_names = sorted(
            name for name in self._waiting.names() if name.startswith("slice=")
        )
        if not slice_names:
            self.rows.write.parquet(f"{self._waiting}/empty")
        return slice_names or ["empty"]


def _slice_label(df: DataFrame, arrival_expr: str, slices: int) -> Column:
    """Return a label that splits rows into roughly equal slices and sorts in arrival order."""
    quantiles = [i / slices for i in range(1, slices + 1)]
    upper_bounds = df.agg(
        F.percentile_approx(F.expr(arrival_expr), quantiles, 1_000)
    ).first()[0] or [0]
    cases = " ".join(
        f"WHEN {arrival_expr} <= {bound} THEN '{i:06}'"
        for i, bound in enumerate(upper_bounds)
    )
    return F.expr(f"CASE {cases} ELSE '{slices:06}' END AS slice")
