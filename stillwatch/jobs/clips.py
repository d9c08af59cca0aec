"""Export the frames of each motion session as a Motion-JPEG clip."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.jpeg import has_jpeg_markers
from stillwatch.operators.folding import fold_groups
from stillwatch.operators.messages import sample_messages
from stillwatch.operators.sampling import filter_moving_frames
from stillwatch.operators.sessions import (
    GAP,
    MAX_DURATION,
    attach_sessions,
    capped_sessions,
    with_session_id,
)
from stillwatch.runtime import materialize
from stillwatch.sources.filesystem import Location, create_in_task
from stillwatch.sources.store import save

_CLIP_SCHEMA = (
    "camera_id string, first bigint, last bigint, pictures bigint, skipped bigint, "
    "clip_bytes bigint, clip_sha256 string, file_name string"
)


def export_clips(
    records: DataFrame, output: str, gap: int = GAP, max_duration: int = MAX_DURATION
) -> DataFrame:
    """Write one clip per capped session to ``clips`` and record its relative path in ``index``.

    A clip is the concatenation of the session's sampled JPEGs. Each run writes to its own
    subfolder and is committed by writing the index, so no stale clip is left beside the new one
    when late frames shift a session's boundaries. File names are derived from session ids, which
    makes task retries idempotent.
    """
    run_id = f"run-{uuid.uuid4().hex}"
    sampled = sample_messages(
        records, "movement", "if(movement, payload, NULL) AS payload"
    )
    jpeg_col = F.when(has_jpeg_markers("payload"), F.col("payload")).alias("picture")
    motion_samples = materialize(
        filter_moving_frames(sampled).select("camera_id", "ts", "movement", jpeg_col)
    )
    session_frames = attach_sessions(
        motion_samples,
        with_session_id(capped_sessions(motion_samples, gap, max_duration), "capped"),
        first="unix_seconds(start_time)",
        last="unix_seconds(end_time)",
        file_name="session_id || '.mjpeg'",
    )
    context = records.sparkSession.sparkContext
    run_dir = Location(context, f"{output}/clips/{run_id}").make_folder().qualified()

    def write_clip(rows: Iterator[dict]) -> Iterator[dict]:
        first_row = next(rows)
        clip = first_row | {"pictures": 0, "skipped": 0, "clip_bytes": 0}
        digest = hashlib.sha256()
        with create_in_task(run_dir, clip["file_name"]) as file:
            for row in chain([first_row], rows):
                if row["picture"] is None:
                    clip["skipped"] += 1
                    continue
                clip["pictures"] += 1
                clip["clip_bytes"] += file.write(row["picture"])
                digest.update(row["picture"])
        yield clip | {"clip_sha256": digest.hexdigest()}

    frames_with_micros = session_frames.withColumn("ts", F.unix_micros("ts"))
    clips = fold_groups(
        frames_with_micros, ["file_name"], ["ts"], write_clip, _CLIP_SCHEMA
    )
    index = clips.selectExpr(
        "camera_id",
        "timestamp_seconds(first) AS start_time",
        "timestamp_seconds(last) AS end_time",
        "* EXCEPT (camera_id, first, last, file_name)",
        f"'{run_id}/' || file_name AS file_name",
    )
    return save(index, f"{output}/index")
