"""Lifecycle management for a job's streaming queries: start, stop, resume and finish."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stillwatch.runtime import cached, session_settings
from stillwatch.sources.filesystem import Location
from stillwatch.sources.store import AppendOnlyTable, load
from stillwatch.sources.watching import batch_bytes, watch_files

END_OF_TIME_MICROS = 10**18
STATE_PARTITIONS_SETTING = "spark.stillwatch.statePartitions"

_STREAMING = "org.apache.spark.sql.execution.streaming"
_QUERY_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.pollingDelay": "100ms",
}
_UNLOAD_STATE_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


class LiveJob:
    """A group of streaming queries whose tables and checkpoints share one output directory.

    Recreating a job on the same directory resumes it from its checkpoints. The first query reads
    the source, and each downstream query reads a table written by an earlier one.

    Jobs with few, large micro-batches can disable ``keep_state_open`` to unload state between
    batches. Executors then hold only the state partitions they are currently processing.
    """

    def __init__(self, spark: SparkSession, output: str, keep_state_open: bool = True):
        self.spark = spark
        self._defaults = _QUERY_DEFAULTS | (
            {} if keep_state_open else _UNLOAD_STATE_SETTINGS
        )
        self.output = output
        self._folder = Location(spark.sparkContext, output)
        self._signals = self._folder / "signals"
        self._writers: dict[str, DataStreamWriter] = {}
        self._first: list[StreamingQuery] = []
        self._later: list[StreamingQuery] = []
        self._bytes_passed_on = 0
        self._schemas: dict[str, StructType] = {}

    def with_watermark(
        self, frames: DataFrame, lateness: int, clock: str = "ts"
    ) -> DataFrame:
        """Add a watermark that drops frames more than ``lateness`` seconds behind the latest one.

        The watermark is shared by all cameras, so ``lateness`` must also cover their clock skew.
        Streams are unbounded, so `end_input` advances the watermark past all event times using a
        sentinel row with a far-future ``clock`` value. The sentinel's own window never closes.
        """
        if lateness < 0:
            raise ValueError(f"lateness cannot be negative, but is {lateness}")
        signals_path = str(self._signals.make_folder())
        markers = watch_files(
            self.spark, signals_path, "value string", "text", bounded=False
        )
        # These columns must be nullable like those in frames, or a batch without frames would
        # change the state schema.
        sentinel = markers.selectExpr(
            "if(value = 'end', '', NULL) AS camera_id",
            f"if(value = 'end', timestamp_micros({END_OF_TIME_MICROS}), NULL) AS {clock}",
        )
        with_sentinel = frames.unionByName(sentinel, allowMissingColumns=True)
        return with_sentinel.withWatermark(clock, f"{lateness} seconds")

    def add(self, name: str, writer: DataStreamWriter) -> None:
        """Register a query. Its name determines its checkpoint location."""
        checkpoint = f"{self.output}/checkpoints/{name}"
        self._writers[name] = writer.option("checkpointLocation", checkpoint)

    def append_to(self, table: str, df: DataFrame) -> None:
        """Register a query that appends each row to a table exactly once."""
        self._schemas[table] = df.schema
        self.add(
            table, df.writeStream.format("parquet").option("path", self.path(table))
        )

    def watch(self, table: str) -> DataFrame:
        """Stream the rows that `append_to` has committed to a table, with no batch size limit."""
        table_dir = (self._folder / table).make_folder()
        return watch_files(
            self.spark, str(table_dir), self._schemas[table], bounded=False
        )

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> None:
        """Register a query that calls ``handler`` on the first batch and every non-empty one.

        Each batch is cached, so it is computed only once. A failed batch is retried with the same
        batch ID, so ``handler`` should use that ID as the table version to stay idempotent.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                if batch_id == 0 or batch.count():
                    handler(batch, batch_id)

        self.add(name, df.writeStream.outputMode(mode).foreachBatch(process_batch))

    def pass_on(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Append rows from the first query to a table that downstream queries read.

        Downstream queries consume all completed writes at once. To keep a backlog from becoming
        one huge micro-batch, this applies backpressure by waiting for them whenever `batch_bytes`
        bytes have been written.
        """
        sink = self.log(table)
        sink.write(df, batch_id)
        self._bytes_passed_on += sink.folder_of(batch_id).size()
        if self._bytes_passed_on >= batch_bytes(self.spark):
            _drain(self._later)
            self._bytes_passed_on = 0

    def path(self, table: str) -> str:
        return f"{self.output}/{table}"

    def log(self, table: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.path(table))

    def table(self, table: str) -> DataFrame:
        """Read the current contents of one of the job's tables."""
        if table in self._schemas:
            return self.spark.read.schema(self._schemas[table]).parquet(
                self.path(table)
            )
        return load(self.spark, self.path(table))

    def has_run(self) -> bool:
        return (self._folder / "checkpoints").exists()

    def run(self, seconds: float | None = None, every: int = 5) -> None:
        """Run all queries indefinitely or for ``seconds``, with trigger interval ``every``."""
        deadline = None if seconds is None else time.monotonic() + seconds
        with self.running(every):
            while deadline is None or time.monotonic() < deadline:
                if any(
                    query.awaitTermination(0.5) for query in self._first + self._later
                ):
                    break

    @contextmanager
    def running(self, every: int = 0, only_backlog: bool = False) -> Iterator[None]:
        """Start all queries on entering the context and stop them on exit."""
        interval_trigger = {"processingTime": f"{every} seconds"}
        source_writer, *downstream_writers = self._writers.values()
        self._wake()
        try:
            for writer in downstream_writers:
                self._later.append(self._start(writer.trigger(**interval_trigger)))
            source_trigger = (
                {"availableNow": True} if only_backlog else interval_trigger
            )
            self._first.append(self._start(source_writer.trigger(**source_trigger)))
            yield
        finally:
            for query in self._first + self._later:
                query.stop()
            self._first, self._later = [], []

    def drain(self) -> None:
        """Block until all queries have processed the available input. Call inside `running`."""
        _drain(self._first + self._later)

    def catch_up(self) -> None:
        """Process all available input in bounded batches, then stop. Sessions stay open."""
        with self.running(only_backlog=True):
            self._first[0].awaitTermination()
            _drain(self._later)

    def end_input(self) -> None:
        """Signal that no more input will arrive after the next micro-batch."""
        self._signals.add_file("end-of-input", b"end\n")

    def finish(self) -> None:
        """Process the remaining input and permanently close all open windows and sessions."""
        with self.running():
            self.drain()
            self.end_input()
            self.drain()

    def _wake(self) -> None:
        """Write an empty signal file to trigger a micro-batch even if there is no new input.

        A job may have stopped after advancing the watermark but before emitting the finalized
        rows. On restart, Spark would withhold those rows until more input arrived. For a new job,
        this micro-batch creates the output tables.
        """
        if self._signals.exists():
            self._signals.add_file(f"wake-{uuid.uuid4().hex}", b"")

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in self._defaults.items()
        }
        # Every state partition costs a task and a commit per micro-batch, even when empty.
        default_parallelism = str(self.spark.sparkContext.defaultParallelism)
        num_partitions = self.spark.conf.get(
            STATE_PARTITIONS_SETTING, default_parallelism
        )
        settings["spark.sql.shuffle.partitions"] = num_partitions
        # Emit rows finalized by a new watermark in the next micro-batch, even without new input.
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "true"
        with session_settings(self.spark, settings):
            return writer.start()


def _drain(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.processAllAvailable()
