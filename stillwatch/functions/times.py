"""Event-time arithmetic on named columns, always in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def time_bucket(ts: str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` that contains ``ts``."""
    return F.expr(f"floor(unix_seconds({ts}) / {seconds})")


def period_start(ts: str, seconds: int) -> Column:
    """Return the start of the epoch-aligned bucket of width ``seconds`` that contains ``ts``."""
    return F.timestamp_seconds(time_bucket(ts, seconds) * seconds)


def time_buckets_between(start: str, end: str, seconds: int) -> Column:
    """Return the indices of all buckets that overlap the closed interval ``[start, end]``."""
    return F.sequence(time_bucket(start, seconds), time_bucket(end, seconds))


def utc_date(ts: str) -> Column:
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def week_start(date: Column | str) -> Column:
    return F.date_sub(date, F.weekday(date))


def whole_seconds_between(start: str, end: str) -> Column:
    """Return ``end - start`` in seconds, after flooring both timestamps to whole seconds."""
    return F.expr(f"unix_seconds({end}) - unix_seconds({start})")


def micros_between(start: str, end: str) -> Column:
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def seconds_between(start: str, end: str) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_seconds(ts: str) -> Column:
    """Convert a timestamp to exact decimal seconds since the epoch."""
    return F.expr(f"unix_micros({ts}) * 0.000001BD")
