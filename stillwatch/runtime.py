"""Spark session configuration, shared scratch storage and DataFrame materialization."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stillwatch.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Images are up to 40 times larger in memory than on disk, so use smaller partitions and
# batches than Spark would choose from the compressed sizes.
SESSION_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Unlike the default INT96, this type has statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
WIDE_ROW_DEFAULTS = SESSION_DEFAULTS | {
    "spark.sql.parquet.columnarReaderBatchSize": "64"
}
"""Defaults for tables with megabyte-sized values, where Spark's 4,096-row batches are too large."""


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SESSION_DEFAULTS
) -> None:
    """Apply each default unless the key is already set in the session configuration."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. It must be configured unless running in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="stillwatch-"))
    return context.getCheckpointDir()


@cache
def _scratch_root(context: SparkContext, shared: str) -> str:
    root = Location(context, f"{shared}/stillwatch-{uuid.uuid4().hex}")
    return root.make_scratch_folder().qualified()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path in the shared folder, valid until the application exits."""
    return f"{_scratch_root(spark.sparkContext, get_shared_folder(spark))}/{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a scratch path valid until the application exits."""
    return output or scratch_path(spark)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss, and lets downstream reads
    benefit from column pruning.
    """
    path = scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on exit.

    Unlike `materialize`, this leaves no files behind, which suits streaming micro-batches.
    """
    try:
        rows.persist().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](*actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs can use idle cores."""
    inherit_local_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_local_properties(action)) for action in actions]
        return [future.result() for future in futures]
