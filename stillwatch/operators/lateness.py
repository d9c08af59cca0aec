"""Event-time lateness of frames that arrive out of order, measured per camera."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.times import MINUTE, time_bucket
from stillwatch.operators.ordered import with_running_max
from stillwatch.operators.sampling import CAMERA_KEYS

ARRIVAL_ORDER = ("arrived_at", "entry_id")


def with_max_event_second(
    entries: DataFrame, block_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Deduplicate timestamped log entries and add ``newest_second``, the running max event time.

    The maximum is computed in arrival order and includes the current entry. It is tracked per
    camera, so a camera with a fast clock does not make the others appear late.
    """
    timestamped = entries.filter("ts IS NOT NULL")
    return with_running_max(
        timestamped.select(
            "camera_id", *ARRIVAL_ORDER, "ts", "frame_id", "movement"
        ).distinct(),
        "newest_second",
        F.unix_seconds("ts"),
        CAMERA_KEYS,
        ARRIVAL_ORDER,
        block=time_bucket("arrived_at", block_seconds),
    )
