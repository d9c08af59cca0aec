"""Batch jobs over stored footage: publish frames, backfill sessions and refresh backgrounds."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.functions.columns import sha256
from stillwatch.functions.detector import DEFAULT_DETECTOR, Detector
from stillwatch.operators import footage
from stillwatch.operators.backgrounds import (
    frames_to_backgrounds,
    filter_superseding_backgrounds,
)
from stillwatch.operators.footage import EMBEDDED_READER, SCALE
from stillwatch.operators.frames import compress_frames, resize_frames
from stillwatch.operators.joins import Lookup
from stillwatch.operators.messages import MAX_MESSAGE_BYTES, encode_messages
from stillwatch.operators.sessions import TIMEOUT, run_sessions
from stillwatch.runtime import materialize, run_concurrently
from stillwatch.sources.store import (
    KeyedTable,
    AppendOnlyTable,
    SnapshotTable,
    save,
    save_all,
)
from stillwatch.sources.videos import VideoReader

VIDEO_COLUMNS = ("video_id", "camera_id", "file_path")


def catalog_videos(
    videos_df: DataFrame, output: str, reader: VideoReader = EMBEDDED_READER
) -> DataFrame:
    """Write the ``catalog`` table with each video's dimensions, length, frame rate and status."""
    metadata_cols = (
        "width",
        "height",
        "frame_count",
        "frames_present",
        "frame_rate",
        "duration",
    )
    catalog_df = footage.probe_videos(videos_df, reader).select(
        *VIDEO_COLUMNS, "status", *metadata_cols
    )
    return save(catalog_df, f"{output}/catalog")


def store_frames(
    videos_df: DataFrame, output: str, reader: VideoReader = EMBEDDED_READER
) -> DataFrame:
    """Write every frame at full resolution to the ``frames`` table and return the frame metadata.

    The table is partitioned by video status, so the same pass over the footage also quarantines
    unreadable videos, with one row each in the ``status=unreadable`` partition.
    """
    metadata_cols = ("ts", "frame_rate", "width", "height", "pixel_sha256")
    frames_df = (
        footage.extract_frames(footage.probe_videos(videos_df, reader), reader)
        .filter("frame_id IS NOT NULL OR status = 'unreadable'")
        .withColumn("pixel_sha256", sha256("pixels"))
        .select(*VIDEO_COLUMNS, "frame_id", *metadata_cols, "pixels", "status")
    )
    table = SnapshotTable(videos_df.sparkSession, f"{output}/frames", layout=["status"])
    stored_df = table.write(frames_df).filter("status != 'unreadable'")
    return stored_df.select("video_id", "frame_id", "camera_id", *metadata_cols)


class FramePublisher:
    """Publishes videos as half-size JPEG frame messages to tables under an output directory.

    - ``topic``: the records, with the video ID and frame dimensions alongside the key and value;
    - ``backgrounds``: one per video, built from its first frame;
    - ``set_aside``: quarantined videos and oversize or undecodable frames, with the reason;
    - ``videos``: every processed video and its status.

    ``send`` also forwards the records to a sink such as a broker. A video is only marked as
    processed afterwards, which gives at-least-once delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        reader: VideoReader = EMBEDDED_READER,
        send: Callable[[DataFrame], None] | None = None,
        max_message_bytes: int = MAX_MESSAGE_BYTES,
    ):
        self.reader = reader
        self.send = send
        self.max_message_bytes = max_message_bytes
        self.topic = AppendOnlyTable(spark, f"{output}/topic")
        self.backgrounds = AppendOnlyTable(spark, f"{output}/backgrounds")
        self.set_aside = AppendOnlyTable(spark, f"{output}/set_aside")
        self.videos = AppendOnlyTable(spark, f"{output}/videos")
        self._runs = AppendOnlyTable(spark, f"{output}/_runs", layout=["outcome"])

    def publish_new(self, videos_df: DataFrame) -> None:
        """Publish the videos that no earlier run or micro-batch has processed.

        Each run stages all its output in a single write. Its records are then moved into the topic
        by a rename, so they are written only once. A run that failed after staging is completed first.
        """
        run_id = max(self.videos.versions(), default=-1) + 1
        if self._runs.folder_of(run_id).exists():
            self._complete(run_id)
            run_id += 1
        if run_id:
            incoming_ids_df = videos_df.select("video_id")
            processed_ids_df = (
                self.videos.read()
                .join(incoming_ids_df, "video_id", "left_semi")
                .select("video_id")
            )
            videos_df = Lookup(
                processed_ids_df, "video_id", traffic=processed_ids_df
            ).join(videos_df, "left_anti")
        self._runs.write(self._encode(videos_df), run_id)
        self._complete(run_id)

    def _encode(self, videos_df: DataFrame) -> DataFrame:
        """Return a 'record' row per publishable frame and a 'note' row per video or rejected frame."""
        probed_df = footage.skip_untimed_frames(
            footage.probe_videos(videos_df, self.reader)
        )
        frames_df = resize_frames(
            footage.extract_frames(probed_df, self.reader), SCALE, SCALE
        )
        reason_expr = f"""CASE WHEN frame_id IS NULL THEN obstacle
                          WHEN payload IS NULL THEN 'undecodable'
                          WHEN length(msg_value) > {self.max_message_bytes} THEN 'oversize' END"""
        outcomes_expr = """array(if(frame_id IS NOT NULL AND reason IS NULL, 'record', NULL),
                            if(frame_id > 0 AND reason IS NULL, NULL, 'note'))"""
        return (
            encode_messages(compress_frames(frames_df))
            .withColumn("reason", F.expr(reason_expr))
            .withColumn("outcome", F.explode(F.array_compact(F.expr(outcomes_expr))))
            .selectExpr(
                *VIDEO_COLUMNS,
                *(
                    "frame_id",
                    "ts",
                    "width",
                    "height",
                    "obstacle",
                    "reason",
                    "outcome",
                    "msg_key",
                ),
                "if(outcome = 'record', msg_value, NULL) AS msg_value",
                "if(outcome = 'note' AND frame_id = 0, pixels, NULL) AS pixels",
            )
        )

    def _complete(self, run_id: int) -> None:
        notes_df = self._runs.read_version(run_id).filter("outcome = 'note'")
        empty_df = notes_df.select(
            "msg_key", "msg_value", "video_id", "width", "height"
        ).limit(0)
        if (staged_path := self._runs.folder_of(run_id) / "outcome=record").exists():
            self.topic.adopt(staged_path, run_id, empty_df.schema)
        records_df = self.topic.write(empty_df, run_id)
        first_frames_df = notes_df.filter("pixels IS NOT NULL").selectExpr(
            "video_id", "camera_id", "ts AS taken_at", "width", "height", "pixels"
        )
        rejected_df = notes_df.filter("reason IS NOT NULL").select(
            *VIDEO_COLUMNS, "frame_id", "reason"
        )
        run_concurrently(
            partial(
                self.backgrounds.write, frames_to_backgrounds(first_frames_df), run_id
            ),
            partial(self.set_aside.write, rejected_df, run_id),
        )
        if self.send:
            self.send(records_df)
        videos_df = notes_df.filter("coalesce(frame_id, 0) = 0")
        self.videos.write(
            videos_df.selectExpr(
                *VIDEO_COLUMNS, "coalesce(obstacle, 'published') AS status"
            ),
            run_id,
        )


def backfill_sessions(
    videos_df: DataFrame,
    output: str,
    reader: VideoReader = EMBEDDED_READER,
    detector: Detector = DEFAULT_DETECTOR,
    timeout: int = TIMEOUT,
) -> DataFrame:
    """Write run ``sessions`` for each video, using its first frame as the background.

    Unusable videos are quarantined in ``set_aside``.
    """
    motion_df = materialize(footage.detect_video_motion(videos_df, reader, detector))
    samples_df = motion_df.filter("movement IS NOT NULL")
    return save_all(
        output,
        sessions=run_sessions(samples_df, timeout, keys=["video_id", "camera_id"]),
        set_aside=motion_df.filter("obstacle IS NOT NULL").selectExpr(
            *VIDEO_COLUMNS, "obstacle AS reason"
        ),
    )["sessions"]


def refresh_backgrounds(
    videos_df: DataFrame, table: KeyedTable, reader: VideoReader = EMBEDDED_READER
) -> DataFrame:
    """Upsert backgrounds from the latest footage where the stored one is stale, corrupt or missing.

    Returns the updated table with an ``action`` column: 'inserted', 'updated' or 'kept'.
    """
    stored_df = table.read()
    candidates_df = footage.latest_first_frame_backgrounds(videos_df, reader)
    upserted_df = table.write(filter_superseding_backgrounds(candidates_df, stored_df))
    existing_df = stored_df.selectExpr("camera_id", "'updated' AS action")
    actions_df = (
        upserted_df.select("camera_id")
        .join(existing_df, "camera_id", "left")
        .fillna("inserted")
    )
    return table.read().join(actions_df, "camera_id", "left").fillna("kept", "action")
