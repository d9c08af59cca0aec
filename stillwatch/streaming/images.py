"""Streaming motion detection over decoded frames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stillwatch.functions.detector import DEFAULT_DETECTOR, Detector
from stillwatch.operators.detection import build_background_lookup, judge_frames
from stillwatch.streaming.job import LiveJob

_DETECTION_COLUMNS = ("image_id", "camera_id", "status", "changed_pixels", "movement")


def verdicts_job(
    images: DataFrame,
    backgrounds: DataFrame,
    output: str,
    detector: Detector = DEFAULT_DETECTOR,
) -> LiveJob:
    """Append each image's motion detection result, or the reason it has none, to ``verdicts``."""
    job = LiveJob(images.sparkSession, output)
    lookup = build_background_lookup(backgrounds)
    verdicts_table = job.log("verdicts")

    # In foreachBatch, the join can detect skewed cameras if the lookup is too large to broadcast.
    def append_verdicts(batch: DataFrame, batch_id: int) -> None:
        verdicts_table.write(
            judge_frames(batch, lookup, detector).select(*_DETECTION_COLUMNS), batch_id
        )

    job.add("verdicts", images.writeStream.foreachBatch(append_verdicts))
    return job
