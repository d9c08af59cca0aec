"""Streaming source for existing and newly arriving files in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stillwatch.sources.filesystem import Location

BATCH_BYTES_SETTING = "spark.stillwatch.batchBytes"
BATCH_BYTES = 16 * 2**30

# By default, Spark skips files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "100000d"


def batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))


def watch_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    bounded: bool = True,
) -> DataFrame:
    """Stream every file at or under a path, regardless of its age.

    Each micro-batch reads up to `BATCH_BYTES_SETTING` bytes, but always at least one file. The
    rest are deferred to later batches, which limits reprocessing after a failure during a backlog.
    Use ``bounded=False`` when related files must be processed in the same micro-batch.
    """
    path = str(path).rstrip("/")
    if Location(spark.sparkContext, path).is_file():
        # Spark's file source only accepts a single file if the path is a glob pattern.
        parent, sep, filename = path.rpartition("/")
        path = f"{parent}{sep}{{{filename}}}"
    options = {"recursiveFileLookup": "true", "maxFileAge": _UNLIMITED_FILE_AGE}
    if bounded:
        options["maxBytesPerTrigger"] = str(batch_bytes(spark))
    return spark.readStream.load(path, file_format, schema, **options)
