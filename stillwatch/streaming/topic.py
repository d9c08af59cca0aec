"""Long-running streaming jobs that consume from or publish to the frame topic."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.detector import DEFAULT_DETECTOR, Detector
from stillwatch.jobs.archive import FrameArchive
from stillwatch.jobs.footage import FramePublisher
from stillwatch.operators import detection, messages
from stillwatch.operators.footage import EMBEDDED_READER
from stillwatch.operators.messages import sifted_rejects, filter_valid_samples
from stillwatch.operators.metrics import closed_session_counters
from stillwatch.operators.sampling import MESSAGE_TIEBREAKERS, sample_latest
from stillwatch.operators.sessions import GAP, MAX_DURATION, TIMEOUT, with_session_id
from stillwatch.runtime import run_concurrently
from stillwatch.sources.store import SnapshotTable
from stillwatch.sources.videos import VideoReader
from stillwatch.streaming import sessions
from stillwatch.streaming.counters import add_to_counters
from stillwatch.streaming.intake import Transform, get_ingest_counts, ingest_stream
from stillwatch.streaming.job import LiveJob

logger = logging.getLogger(__name__)

Listener = Callable[[DataFrame], None]

_FRAMES_SCHEMA = (
    "camera_id string, ts timestamp, frame_id bigint, partition_no int, log_offset bigint, "
    "movement boolean, status string"
)


def flag_sessions_job(
    records: DataFrame,
    output: str,
    lateness: int = 0,
    gap: int = GAP,
    max_duration: int = MAX_DURATION,
    announce: Listener | None = None,
) -> LiveJob:
    """Append capped sessions to ``sessions`` as they close, using the producers' motion flags.

    Malformed records are written to ``rejects``. Samples more than ``lateness`` seconds behind
    the latest event time across all cameras are written to ``late``. The single-row ``intake``
    table counts both, and ``metrics`` counts the sessions; all are updated after each micro-batch.
    If provided, ``announce`` is called with the sessions closed in each micro-batch.
    """
    job = LiveJob(records.sparkSession, output)

    def parse_batch(batch: DataFrame) -> DataFrame:
        return messages.sample_with_rejects(batch, "movement").withColumn(
            "status", F.lit(detection.STATUS_OK)
        )

    samples = _finalized_samples(job, records, parse_batch, lateness)
    _write_session_output(
        job,
        sessions.capped_sessions(samples, gap, max_duration, True),
        "capped",
        announce,
    )
    return job


def detector_sessions_job(
    records: DataFrame,
    backgrounds: DataFrame,
    output: str,
    lateness: int = 0,
    detector: Detector = DEFAULT_DETECTOR,
    timeout: int = TIMEOUT,
    announce: Listener | None = None,
) -> LiveJob:
    """Append run sessions to ``sessions`` as they close, using motion detected in the images.

    Detection runs on arrival, so only motion flags are held in state until the watermark passes.
    Images that cannot be evaluated are written to ``skipped`` and treated as missing samples. The
    other output tables are the same as in `flag_sessions_job`.
    """
    job = LiveJob(records.sparkSession, output)
    lookup = detection.build_background_lookup(backgrounds)

    def parse_batch(batch: DataFrame) -> DataFrame:
        batch_lookup = lookup.with_traffic(messages.with_camera_key(batch))
        detect_motion = partial(
            detection.judge_frames, backgrounds=batch_lookup, detector=detector
        )
        return messages.sample_with_rejects(batch, "payload", then=detect_motion)

    def get_skipped_samples(parsed: DataFrame) -> DataFrame:
        return detection.skipped_samples(filter_valid_samples(parsed))

    samples = _finalized_samples(
        job, records, parse_batch, lateness, skipped=get_skipped_samples
    )
    _write_session_output(
        job, sessions.run_sessions(samples, timeout, tally=True), "run", announce
    )
    return job


def _finalized_samples(
    job: LiveJob,
    records: DataFrame,
    parse_batch: Transform,
    lateness: int,
    **side_outputs: Transform,
) -> DataFrame:
    """Parse each record once and return the valid samples that the watermark has passed."""
    frames = ingest_stream(
        job,
        records,
        parse_batch,
        _FRAMES_SCHEMA,
        lateness,
        rejects=sifted_rejects,
        **side_outputs,
    )
    return sample_latest(frames, MESSAGE_TIEBREAKERS).filter(detection.is_ok())


def _write_session_output(
    job: LiveJob, sessions_with_counts: DataFrame, rule: str, announce: Listener | None
) -> None:
    metrics = SnapshotTable(job.spark, job.path("metrics"))
    events_received = F.coalesce(F.sum("events_received"), F.lit(0)).alias(
        "events_received"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        closed_sessions = with_session_id(
            batch.filter("start_time IS NOT NULL").drop("events_received"), rule
        )
        counts = batch.agg(events_received, *closed_session_counters())
        written_sessions, _ = run_concurrently(
            partial(job.log("sessions").write, closed_sessions, batch_id),
            partial(add_to_counters, metrics, counts, batch_id),
        )
        if announce:
            announce(written_sessions)

    job.for_each_batch("sessions", sessions_with_counts, write_batch)


def report_sessions(job: LiveJob) -> dict:
    """Log and return a session job's cumulative counters and duration statistics."""
    metrics = SnapshotTable(job.spark, job.path("metrics"))
    report = get_ingest_counts(job) | (
        metrics.read().first().asDict() if metrics.versions() else {}
    )
    logger.info("sessions in %s: %s", job.output, report)
    return report


def archive_job(records: DataFrame, output: str) -> LiveJob:
    """Write deduplicated frames to a `FrameArchive` and malformed records to ``rejects``.

    Frames are deduplicated against the archive itself, so a redelivered frame is detected no
    matter how late it arrives.
    """
    job = LiveJob(records.sparkSession, output)
    archive = FrameArchive(job.spark, output)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            partial(
                job.log("rejects").write, messages.rejected_records(batch), batch_id
            ),
            partial(archive.add, batch.filter("error IS NULL"), batch_id),
        )

    decoded = messages.decode_messages(records, "flag")
    decoded = decoded.withColumn(
        "msg_value", F.expr("if(error IS NULL, NULL, msg_value)")
    )
    job.for_each_batch("archive", decoded, write_batch)
    return job


def publish_job(
    videos: DataFrame,
    output: str,
    reader: VideoReader = EMBEDDED_READER,
    send: Listener | None = None,
) -> LiveJob:
    """Publish the frames of each incoming video exactly once to the `FramePublisher` tables."""
    job = LiveJob(videos.sparkSession, output)
    publisher = FramePublisher(job.spark, output, reader, send)
    job.add(
        "publish",
        videos.writeStream.foreachBatch(lambda batch, _: publisher.publish_new(batch)),
    )
    return job
