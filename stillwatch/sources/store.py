"""Versioned result tables on plain Parquet, with atomic and idempotent writes.

Each write goes to a hidden staging directory that is then renamed to ``version=<number>``, so
readers never see a partial write. Writing a version that already exists is a no-op, which makes
micro-batch retries and repeated loads safe. Committed data is never overwritten or deleted.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stillwatch.runtime import run_concurrently
from stillwatch.sources.filesystem import Location, make_staging_name
from stillwatch.sources.watching import watch_files

DELETED = "deleted"
"""Optional boolean tombstone column in an upsert. True deletes the row with that key."""

_METADATA_FILE = "_table.json"

Schema = StructType | str


class AppendOnlyTable:
    """A table where each write appends rows. Any Parquet reader can read its directory.

    ``layout`` lists the partition columns.
    """

    kind = "log"
    key: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str, layout: Sequence[str] = ()):
        self.spark = spark
        self.folder = Location(spark.sparkContext, path)
        self.layout = layout

    def versions(self, before: int | None = None) -> list[int]:
        name_parts = (name.partition("=") for name in self.folder.names())
        all_versions = sorted(
            int(value) for prefix, _, value in name_parts if prefix == "version"
        )
        return [
            version for version in all_versions if before is None or version < before
        ]

    def write(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Commit rows as a version, by default the next one, and return that version's rows."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        if not self.folder_of(version).exists():
            staging_dir = self.folder / make_staging_name()
            rows.write.partitionBy(*self.layout).parquet(str(staging_dir))
            self.adopt(staging_dir, version, rows.schema)
        return self._scan([version], rows.schema).drop("version")

    def adopt(self, staging_dir: Location, version: int, schema: StructType) -> None:
        """Commit a fully written directory as a new version by renaming it, without copying."""
        _write_metadata(self, schema)
        staging_dir.move_to(self.folder_of(version))

    def folder_of(self, version: int) -> Location:
        return self.folder / f"version={version}"

    def read(
        self, before: int | None = None, schema: Schema | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        If ``schema`` is given, a table that has not been written yet reads as empty.
        """
        return self._scan(self.versions(before), schema).drop("version")

    def read_version(self, version: int) -> DataFrame:
        """Read only the rows written in the given version."""
        return self._scan([version], None).drop("version")

    def watch(self, schema: Schema) -> DataFrame:
        """Stream all existing and future rows, never splitting a write across micro-batches."""
        return watch_files(
            self.spark, str(self.folder.make_folder()), schema, bounded=False
        )

    def _scan(self, versions: list[int], schema: Schema | None) -> DataFrame:
        if schema is None:
            schema = StructType.fromJson(_read_metadata(self.folder)["schema"])
        elif isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        reader = self.spark.read.schema(StructType(list(schema)).add("version", "long"))
        if not versions:
            return reader.parquet().limit(0)
        version_paths = (f"{self.folder}/version={version}" for version in versions)
        df = reader.option("basePath", str(self.folder)).parquet(*version_paths)
        return df.select(*schema.names, "version") if self.layout else df


class SnapshotTable(AppendOnlyTable):
    """A table where each write is a full snapshot that supersedes the previous one."""

    kind = "snapshot"

    def read(
        self, before: int | None = None, schema: Schema | None = None
    ) -> DataFrame:
        # Streams usually read the previous batch's version, so try it before listing all versions.
        previous_exists = before and self.folder_of(before - 1).exists()
        latest = [before - 1] if previous_exists else self.versions(before)[-1:]
        return self._scan(latest, schema).drop("version")


class KeyedTable(AppendOnlyTable):
    """A merge-on-read table where each write upserts or deletes at most one row per key.

    Writes store only their own rows, and reads select the latest row per key. Every
    ``compact_every`` writes, the table is compacted into a snapshot that later reads start from.
    For tables too large for that, disable automatic compaction and call `compact` occasionally.
    ``layout`` must be a subset of ``key`` so that partition pruning applies.
    """

    kind = "keyed"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        layout: Sequence[str] = (),
        compact_every: int | None = 32,
    ):
        super().__init__(spark, path, layout)
        self.key = key
        self.compact_every = compact_every
        self._compacted = AppendOnlyTable(spark, f"{path}/_compacted")

    def write(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, F.lit(False))
        written_df = super().write(rows, version)
        if self.compact_every and len(self._live_versions()[1]) >= self.compact_every:
            self.compact()
        return written_df

    def read(
        self, before: int | None = None, schema: Schema | None = None
    ) -> DataFrame:
        base_versions, delta_versions = self._live_versions(before)
        if not base_versions and not delta_versions:
            return self._scan([], schema).drop("version", DELETED)
        return self._newest(
            self._all_rows(base_versions, delta_versions),
            len(base_versions + delta_versions),
        )

    def find(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Look up the rows whose key appears in ``keys_df``.

        The first pass scans only the key columns. The remaining columns are then read only from
        versions that contain a match.
        """
        df = self._all_rows(*self._live_versions(before))
        matched_df = df.join(
            keys_df.select(*self.key).distinct(), list(self.key), "left_semi"
        )
        versions = distinct_values(matched_df, "version")
        return self._newest(
            matched_df.filter(F.col("version").isin(versions)), len(versions)
        )

    def compact(self, without: DataFrame | None = None) -> None:
        """Write the current rows as a snapshot so that they can be read without a shuffle.

        Rows whose key is in ``without`` are excluded, which deletes them without a new version.
        """
        base_versions, delta_versions = self._live_versions()
        if delta_versions or without is not None:
            df = self.read()
            if without is not None:
                df = df.join(without, list(self.key), "left_anti").select(df.columns)
            self._snapshots((base_versions + delta_versions)[-1]).write(
                df.withColumn(DELETED, F.lit(False))
            )

    def _snapshots(self, version: int) -> SnapshotTable:
        """Return the table of snapshots compacted between ``version`` and the next write."""
        return SnapshotTable(
            self.spark, str(self._compacted.folder_of(version)), self.layout
        )

    def _live_versions(self, before: int | None = None) -> tuple[list[int], list[int]]:
        started_compactions = reversed(self._compacted.versions(before))
        base_versions = next(
            ([v] for v in started_compactions if self._snapshots(v).versions()), []
        )
        return base_versions, [
            v
            for v in self.versions(before)
            if not base_versions or v > base_versions[0]
        ]

    def _all_rows(
        self, base_versions: list[int], delta_versions: list[int]
    ) -> DataFrame:
        df = self._scan(delta_versions, None)
        for version in base_versions:
            snapshot_df = self._snapshots(version).read()
            df = df.unionByName(snapshot_df.withColumn("version", F.lit(version)))
        return df

    def _newest(self, rows: DataFrame, num_versions: int) -> DataFrame:
        if num_versions > 1:
            row_num = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("version"))
            )
            rows = rows.withColumn("version", row_num).filter("version = 1")
        return rows.filter(~F.col(DELETED)).drop("version", DELETED)


class DatePartitionedTable:
    """A table with one `KeyedTable` per date partition, stored under ``<column>=<date>``.

    Operations on specific dates list and open only those partitions, regardless of how much
    history the table holds. The key must uniquely determine the date.
    """

    kind = "dated"

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], date_column: str
    ):
        self.spark = spark
        self.folder = Location(spark.sparkContext, path)
        self.key = key
        self.column = date_column
        self.layout = [date_column]

    def dates(self) -> list[date]:
        return self._dates_in(self.folder)

    def on(self, day: date) -> KeyedTable:
        path = f"{self.folder}/{self.column}={day}"
        return KeyedTable(self.spark, path, self.key, compact_every=None)

    def write(self, rows: DataFrame, version: int) -> None:
        """Write all partitions in one pass. A retry commits those that a failed write missed."""
        _write_metadata(self, rows.schema)
        rows = rows.withColumn(DELETED, F.lit(False))
        staging_dir = self.folder / make_staging_name()
        rows.write.partitionBy(self.column).parquet(str(staging_dir))
        for day in self._dates_in(staging_dir):
            if not (table := self.on(day)).folder_of(version).exists():
                table.adopt(
                    staging_dir / f"{self.column}={day}",
                    version,
                    rows.drop(self.column).schema,
                )
        staging_dir.remove_draft()

    def read(self) -> DataFrame:
        """Read the union of all date partitions."""
        schema = StructType.fromJson(_read_metadata(self.folder)["schema"])
        partition_dfs = (
            self.on(day).read().withColumn(self.column, F.lit(day))
            for day in self.dates()
        )
        empty_df = self.spark.read.schema(schema).parquet().limit(0)
        return reduce(lambda acc, df: acc.unionByName(df), partition_dfs, empty_df)

    def _dates_in(self, folder: Location) -> list[date]:
        name_parts = (name.partition("=") for name in folder.names())
        return sorted(
            date.fromisoformat(day)
            for name, _, day in name_parts
            if name == self.column
        )


def distinct_values(rows: DataFrame, partition_column: str) -> list:
    return [value for (value,) in rows.select(partition_column).distinct().collect()]


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write a new full snapshot of the table at ``path`` and return the stored rows."""
    return SnapshotTable(rows.sparkSession, path).write(rows)


def save_all(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Run `save` concurrently for several tables under one directory."""
    writes = (partial(save, df, f"{folder}/{name}") for name, df in tables.items())
    return dict(zip(tables, run_concurrently(*writes), strict=True))


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of any table written by this library, or of plain Parquet data."""
    folder = Location(spark.sparkContext, path)
    if not (folder / _METADATA_FILE).exists():
        return spark.read.parquet(path)
    metadata = _read_metadata(folder)
    if metadata["kind"] == KeyedTable.kind:
        return KeyedTable(spark, path, metadata["key"], metadata["layout"]).read()
    if metadata["kind"] == DatePartitionedTable.kind:
        return DatePartitionedTable(
            spark, path, metadata["key"], *metadata["layout"]
        ).read()
    table_cls = (
        SnapshotTable if metadata["kind"] == SnapshotTable.kind else AppendOnlyTable
    )
    return table_cls(spark, path, metadata["layout"]).read()


def _write_metadata(
    table: AppendOnlyTable | DatePartitionedTable, schema: StructType
) -> None:
    metadata = {"kind": table.kind, "key": table.key, "layout": table.layout}
    metadata["schema"] = schema.jsonValue()
    table.folder.add_file(_METADATA_FILE, json.dumps(metadata).encode())


def _read_metadata(folder: Location) -> dict:
    metadata_file = folder / _METADATA_FILE
    if not metadata_file.exists():
        raise FileNotFoundError(f"nothing has been written to {folder}")
    return json.loads(metadata_file.read())
