"""Build motion sessions from a batch read of the frame topic.

Both jobs parse the topic once and write these tables under their output directory:

- ``sessions``, overwritten on each rerun;
- ``session_log``, a one-sentence description of each session;
- ``metrics``, one row of counters and duration statistics;
- ``rejects``, the malformed records with the rejection reason.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from stillwatch.functions.detector import DEFAULT_DETECTOR, Detector
from stillwatch.operators.descriptions import (
    describe_capped_sessions,
    describe_run_sessions,
)
from stillwatch.operators.detection import (
    build_background_lookup,
    is_ok,
    judge_frames,
    skipped_samples,
)
from stillwatch.operators.messages import (
    sample_with_rejects,
    sifted_rejects,
    filter_valid_samples,
    with_camera_key,
)
from stillwatch.operators.metrics import session_counters
from stillwatch.operators.sessions import (
    GAP,
    MAX_DURATION,
    TIMEOUT,
    capped_sessions,
    run_sessions,
    with_session_id,
)
from stillwatch.runtime import materialize
from stillwatch.sources.store import save_all

logger = logging.getLogger(__name__)


def sessionize_by_flags(
    records_df: DataFrame, output: str, gap: int = GAP, max_duration: int = MAX_DURATION
) -> DataFrame:
    """Build capped sessions from the producers' motion flags, without decoding any images."""
    parsed_df = materialize(sample_with_rejects(records_df, "movement"))
    samples_df = filter_valid_samples(parsed_df)
    sessions_df = with_session_id(
        capped_sessions(samples_df, gap, max_duration), "capped"
    )
    stored_df = save_all(
        output, sessions=sessions_df, rejects=sifted_rejects(parsed_df)
    )["sessions"]
    _write_session_report(
        output, samples_df, describe_capped_sessions(stored_df, gap, max_duration)
    )
    return stored_df


def sessionize_by_detector(
    records_df: DataFrame,
    backgrounds: DataFrame,
    output: str,
    detector: Detector = DEFAULT_DETECTOR,
    timeout: int = TIMEOUT,
) -> DataFrame:
    """Build run sessions by detecting motion in one frame per camera per second.

    Samples that cannot be evaluated are written to the ``skipped`` table and treated as missing.
    """
    background_lookup = build_background_lookup(
        backgrounds, traffic=with_camera_key(records_df)
    )
    detect_motion = partial(
        judge_frames, backgrounds=background_lookup, detector=detector
    )
    parsed_df = materialize(
        sample_with_rejects(records_df, "payload", then=detect_motion)
    )
    samples_df = filter_valid_samples(parsed_df).filter(is_ok())
    stored_df = save_all(
        output,
        sessions=with_session_id(run_sessions(samples_df, timeout), "run"),
        rejects=sifted_rejects(parsed_df),
        skipped=skipped_samples(filter_valid_samples(parsed_df)),
    )["sessions"]
    _write_session_report(output, samples_df, describe_run_sessions(stored_df, timeout))
    return stored_df


def _write_session_report(
    output: str, samples_df: DataFrame, sessions_df: DataFrame
) -> None:
    tables = save_all(
        output,
        session_log=sessions_df.select("camera_id", "start_time", "description"),
        metrics=session_counters(samples_df, sessions_df),
    )
    logger.info("sessions in %s: %s", output, tables["metrics"].first().asDict())
