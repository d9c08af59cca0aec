"""File utilities that resolve the filesystem from the path's URI scheme."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext

_STAGING_PREFIX = "_draft-"


class Location:
    """A file or directory accessed through Spark's Hadoop configuration. Driver only."""

    def __init__(self, spark_context: SparkContext, path: str):
        self._context = spark_context
        self._text = str(path).rstrip("/")
        self._path = getattr(spark_context._jvm, "org.apache.hadoop.fs.Path")(
            self._text
        )
        self._system = self._path.getFileSystem(
            spark_context._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._context, f"{self._text}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def make_folder(self) -> Location:
        self._system.mkdirs(self._path)
        return self

    def make_scratch_folder(self) -> Location:
        """Create a temporary directory that is deleted on exit. The path must not exist."""
        if self.exists():
            raise FileExistsError(self._text)
        self.make_folder()
        self._system.deleteOnExit(self._path)
        return self

    def add_file(self, name: str, content: bytes) -> Location:
        """Atomically create a file in this directory, unless it already exists."""
        target = self / name
        if not target.exists():
            staging_file = self / make_staging_name()
            stream = self._system.create(staging_file._path)
            try:
                stream.write(content)
            finally:
                stream.close()
            staging_file.move_to(target)
        return target

    def remove_draft(self) -> None:
        """Recursively delete a staging directory that was named with `make_staging_name`."""
        if not self._path.getName().startswith(_STAGING_PREFIX):
            raise ValueError(f"{self} is no draft")
        self._system.delete(self._path, True)

    def read(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


def make_staging_name() -> str:
    """Return a unique name for uncommitted output. The leading underscore hides it from Spark."""
    return f"{_STAGING_PREFIX}{uuid.uuid4().hex}"


def open_in_task(path: str) -> pa.NativeFile:
    """Open a file for ranged reads from a Python task, which has no access to Hadoop."""
    filesystem, resolved_path = _resolve_arrow_filesystem(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def create_in_task(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a staging file and rename it on success, so that task retries are safe."""
    filesystem, resolved_dir = _resolve_arrow_filesystem(folder)
    staging_path = f"{resolved_dir}/{make_staging_name()}"
    with filesystem.open_output_stream(staging_path) as stream:
        yield stream
    filesystem.move(staging_path, f"{resolved_dir}/{name}")


def _resolve_arrow_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path, which is not percent-encoded, to an Arrow filesystem and path."""
    uri_prefix, raw_path = re.fullmatch(
        r"(\w+:(?://[^/]*)?)?(.*)", path, re.DOTALL
    ).groups()
    return fs.FileSystem.from_uri(
        (uri_prefix or "file:").replace("s3a:", "s3:") + quote(raw_path)
    )
