"""Print sessions or write them to any of Spark's built-in sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_sessions(
    sessions: DataFrame, sink: str = "console", **options: str
) -> StreamingQuery | None:
    """Append sessions to a sink such as console, json or memory. Return the query if streaming."""
    if sessions.isStreaming:
        return sessions.writeStream.start(format=sink, outputMode="append", **options)
    sessions.write.save(format=sink, mode="append", **options)
    return None


def print_descriptions(df: DataFrame) -> None:
    """Print the ``description`` column, fetching one partition at a time."""
    for (line,) in df.select("description").toLocalIterator():
        print(line, flush=True)
