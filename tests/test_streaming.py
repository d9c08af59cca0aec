"""Tests for streaming jobs: output timing, late data, batch boundaries, restarts and failures."""

import os
import re
import time
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest

from stillwatch.functions.times import DAY
from stillwatch.jobs.archive import FrameArchive
from stillwatch.plans import history_sql, live, live_sql
from stillwatch.runtime import session_settings
from stillwatch.sources.sinks import write_sessions
from stillwatch.sources.store import load
from stillwatch.sources.tables import SCHEMAS, watch_as
from stillwatch.sources.watching import BATCH_BYTES_SETTING
from stillwatch.streaming import fleet, late, monitor, sessions, topic
from stillwatch.streaming.replay import Replay
from tests.made_up import make_log_entry, message, make_topic_record
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    at,
    to_offset_seconds,
    select_fields,
    collect_rows,
    read_table_rows,
    write_tables,
)


class FileStreamHarness:
    """Write input files to a streaming source directory, rebuilding the job for each run."""

    def __init__(self, spark, base_dir, table, job_factory):
        self.inbox = base_dir / "inbox"
        self.table = table
        self.numbers = count()
        self.inbox.mkdir()
        self.job = lambda: job_factory(
            watch_as(spark, str(self.inbox), table), f"{base_dir}/out"
        )

    def put(self, rows):
        target_path = self.inbox / f"{next(self.numbers)}.parquet"
        pq.write_table(to_arrow_table(rows, SCHEMAS[self.table]), self.inbox / "_draft")
        (self.inbox / "_draft").rename(target_path)

    def deliver(self, *rows):
        self.put(rows)
        job = self.job()
        job.catch_up()
        return job


def spans(job):
    return [
        (to_offset_seconds(row["start_time"]), row["events_processed"], row["reason"])
        for row in collect_rows(job.table("sessions").orderBy("start_time"))
    ]


def delete_last_commit(base_dir, query_name):
    """Delete the latest checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = base_dir / "out" / "checkpoints" / query_name / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()


def test_sessions_close_on_still_frame_timeout_and_end_of_input(
    spark, tmp_path, caplog
):
    job_factory = partial(
        fleet.appending_job, table="sessions", operator=sessions.run_sessions
    )
    harness = FileStreamHarness(spark, tmp_path, "frame_log", job_factory)
    job = harness.deliver(
        make_log_entry(0, 0),
        make_log_entry(1, 1, False),
        make_log_entry(2, 5),
        make_log_entry(3, 20, False, "yard"),
    )
    assert spans(job) == [(0, 1, "Movement Stopped")]

    job = harness.deliver(
        make_log_entry(4, 6), make_log_entry(5, 25), make_log_entry(6, 55, True, "yard")
    )
    assert spans(job)[1:] == [(5, 2, "Inactivity")]
    assert "1 frames came too late" in caplog.text
    assert job.table("late").select("entry_id", "seconds_behind").collect() == [(4, 14)]

    job.finish()
    assert spans(job)[2:] == [(55, 1, "Inactivity")]


def test_sample_is_emitted_after_allowed_lateness(spark, tmp_path):
    job_factory = partial(
        fleet.appending_job, table="samples", operator=lambda df: df, lateness=10
    )
    harness = FileStreamHarness(spark, tmp_path, "frame_log", job_factory)
    assert (
        harness.deliver(make_log_entry(0, 0.1), make_log_entry(1, 10.9))
        .table("samples")
        .count()
        == 0
    )
    samples_df = harness.deliver(make_log_entry(2, 0.7), make_log_entry(3, 11)).table(
        "samples"
    )
    assert [row.frame_id for row in samples_df.collect()] == [2]


def test_alert_is_emitted_before_session_closes(spark, tmp_path):
    job_factory = partial(
        fleet.appending_job, table="alerts", operator=sessions.motion_alerts
    )
    job = FileStreamHarness(spark, tmp_path, "frame_log", job_factory).deliver(
        *(make_log_entry(n, n) for n in range(3))
    )
    assert job.table("alerts").select("frame_id", "quiet_seconds").collect() == [
        (0, None)
    ]


def test_per_camera_watermark_closes_sessions_with_duplicates_across_batches(
    spark, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, "frame_log", late.on_time_sessions_job)
    late_entry = make_log_entry(2, 1, arrived_at=at(3))
    future_entry = make_log_entry(3, 9_000, False, "fast", arrived_at=at(3))
    assert (
        spans(
            harness.deliver(
                make_log_entry(0, 0), make_log_entry(1, 2.2), late_entry, future_entry
            )
        )
        == []
    )
    job = harness.deliver(
        late_entry,
        make_log_entry(4, 2.9, False, arrived_at=at(4)),
        make_log_entry(5, 60),
    )
    assert spans(job) == [(0, 1, "Inactivity")]
    assert late.report_dropped(job) == 1
    job.finish()
    assert spans(job)[1:] == [(60, 1, "Inactivity")]


def test_archive_is_idempotent_on_micro_batch_retry(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "frame_messages", topic.archive_job)
    harness.deliver(
        make_topic_record(5, message(0, b"winner")), make_topic_record(6, None)
    )
    harness.deliver(
        make_topic_record(1, message(0, b"loser")), make_topic_record(7, None)
    )
    delete_last_commit(tmp_path, "archive")
    job = harness.deliver(make_topic_record(8, message(1, b"next")))
    archive_df = job.table("archive").orderBy("ts").select("copies", "payload")
    assert archive_df.collect() == [(2, b"winner"), (1, b"next")]
    assert job.table("rejects").count() == 2


def test_backlog_with_old_files_runs_in_bounded_batches(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "frame_messages", topic.archive_job)
    harness.deliver(make_topic_record(0, message(0)))
    for offset in (1, 2, 3):
        harness.put([make_topic_record(offset, message(offset % 3))])
    os.utime(harness.inbox / "2.parquet", (0, time.time() - 8 * DAY))
    with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        (job := harness.job()).catch_up()
    assert job.log("rejects").versions() == [0, 1, 2, 3]
    assert dict(job.table("archive").select("log_offset", "copies").collect()) == {
        1: 1,
        2: 1,
        3: 2,
    }


def test_session_query_reads_backlog_in_bounded_batches(spark, tmp_path):
    job_factory = partial(
        fleet.appending_job, table="sessions", operator=sessions.gap_sessions
    )
    harness = FileStreamHarness(spark, tmp_path, "frame_log", job_factory)
    for file_index in range(3):
        harness.put(
            [
                make_log_entry(n, 10 * n)
                for n in range(5 * file_index, 5 * file_index + 5)
            ]
        )
        os.utime(harness.inbox / f"{file_index}.parquet", (0, time.time() + file_index))
    with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        (job := harness.job()).finish()
    assert job.table("sessions").select("duration", "events_processed").collect() == [
        (140, 15)
    ]
    source_logs = (tmp_path / "out/checkpoints/sessions/sources").glob("*/[0-9]*")
    versions_per_batch = [
        set(re.findall(r"version=\d+", log_file.read_text()))
        for log_file in source_logs
    ]
    assert sorted(map(len, filter(None, versions_per_batch))) == [1, 1, 1]


def test_archive_batch_reads_only_affected_date_partitions(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "frame_messages", topic.archive_job)
    harness.deliver(
        make_topic_record(0, message(0)), make_topic_record(1, message(DAY))
    )
    for file in (tmp_path / "out/archive/frame_date=2025-03-03").rglob("*.*"):
        file.write_bytes(b"made unreadable for the test")
    harness.deliver(make_topic_record(2, message(DAY)))
    assert (
        load(spark, f"{tmp_path}/out/archive/frame_date=2025-03-04").first().copies == 2
    )


def test_pruning_between_batches_deletes_still_frames_outside_sessions(spark, tmp_path):
    flags = {0: 0, 10: 1, 11: 0, 12.2: 0, 12.5: 1, 13: 0, 500: None, DAY: 0}
    harness = FileStreamHarness(spark, tmp_path, "frame_messages", topic.archive_job)
    harness.deliver(
        *(
            make_topic_record(n, message(s, movement=flag))
            for n, (s, flag) in enumerate(flags.items())
        )
    )
    for expected_deleted in (2, 0):
        report_df = FrameArchive(spark, f"{tmp_path}/out").prune(before=at(DAY).date())
        counts = (
            report_df.orderBy("frame_date").drop("camera_id", "frame_date").collect()
        )
        assert counts == [(5, expected_deleted, 15, 3 * expected_deleted), (1, 0, 3, 0)]
    archived_rows = collect_rows(
        harness.deliver(make_topic_record(9, message(700))).table("archive")
    )
    assert sorted(to_offset_seconds(row["ts"]) for row in archived_rows) == [
        10,
        11,
        12.2,
        12.5,
        500,
        700,
        DAY,
    ]


def test_late_frames_from_clock_skew_are_recorded_and_counted_while_running(
    spark, tmp_path
):
    def make_motion_records(seconds, key=b"gate"):
        return [
            make_topic_record(second, message(second, movement=1), key)
            for second in seconds
        ]

    harness = FileStreamHarness(
        spark, tmp_path, "frame_messages", partial(topic.flag_sessions_job, lateness=10)
    )
    harness.put(make_motion_records(range(5)) + make_motion_records([3_600], b"fast"))
    with (job := harness.job()).running():
        job.drain()
        assert job.table("metrics").select(
            "events_received", "duration_max"
        ).collect() == [(5, 4)]
        harness.put(
            make_motion_records([*range(5, 21), 3_589, 3_590])
            + make_motion_records([3_620], b"fast")
        )
        job.drain()
        report = topic.report_sessions(job)
    assert sorted(row.log_offset for row in job.table("late").collect()) == [
        *range(5, 21),
        3_589,
    ]
    expected = {
        "late_frames": 17,
        "events_received": 7,
        "events_processed": 5,
        "duration_mean": 4,
    }
    assert select_fields(report, *expected) == expected


def test_live_counters_use_per_camera_event_time(spark, tmp_path):
    def make_record(offset, second, flag, key=b"gate"):
        return make_topic_record(
            offset, message(second, movement=flag), key, appended=offset
        )

    def collect_counters(job):
        return {
            camera_id: tuple(values)
            for camera_id, *values in job.table("counters").collect()
        }

    harness = FileStreamHarness(spark, tmp_path, "frame_messages", monitor.counters_job)
    job = harness.deliver(
        make_record(0, 0, 1),
        make_record(1, 3, 1),
        make_record(2, 9.1, 1),
        make_record(3, 9_000, 1, b"fast"),
    )
    assert collect_counters(job)["gate"] == (3, 0, 3, 0, 0, None, None, None, None)
    delete_last_commit(tmp_path, "counters")
    job = harness.deliver(
        make_record(4, 9.6, 0),
        make_record(5, 8, 1),
        make_record(6, 63, 0),
        make_topic_record(7, b"{oops"),
    )
    assert collect_counters(job) == {
        "gate": (6, 1, 2, 2, 1, 3, 3, 3, 3),
        "fast": (1, 0, 1, 0, 0, None, None, None, None),
        None: (7, 1, 3, 2, 1, 3, 3, 3, 3),
    }
    assert (job.table("late").first().log_offset, job.table("rejects").count()) == (
        5,
        1,
    )


def test_metrics_are_idempotent_on_micro_batch_retry(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "frame_log", fleet.session_metrics_job)
    harness.deliver(make_log_entry(0, 0), make_log_entry(1, 10), make_log_entry(2, 100))
    delete_last_commit(tmp_path, "metrics")
    metrics_df = harness.deliver(make_log_entry(3, 200)).table("metrics")
    assert metrics_df.select("sessions_processed", "events_processed").collect() == [
        (2, 3)
    ]


def test_timed_run_stops_and_sessions_stream_to_another_sink(spark, tmp_path):
    job_factory = partial(
        fleet.appending_job, table="sessions", operator=sessions.gap_sessions
    )
    harness = FileStreamHarness(spark, tmp_path, "frame_log", job_factory)
    harness.put(
        [
            make_log_entry(0, 0),
            make_log_entry(1, 59),
            make_log_entry(2, 119),
            make_log_entry(3, 500),
        ]
    )
    job = harness.job()
    job.run(seconds=2)
    assert not spark.streams.active
    job.catch_up()
    query = write_sessions(job.watch("sessions"), "memory", queryName="closed_periods")
    query.processAllAvailable()
    query.stop()
    assert sorted(row.duration for row in spark.table("closed_periods").collect()) == [
        0,
        59,
    ]


def test_interrupted_finish_can_be_retried(spark, tmp_path):
    job_factory = partial(
        fleet.appending_job, table="sessions", operator=sessions.gap_sessions
    )
    harness = FileStreamHarness(spark, tmp_path, "frame_log", job_factory)
    job = harness.deliver(make_log_entry(0, 0), make_log_entry(1, 30))
    job.end_input()
    job.run(seconds=3, every=10**8)
    assert job.table("sessions").count() == 0
    harness.job().finish()
    assert [row.duration for row in job.table("sessions").collect()] == [30]


def test_smaller_micro_batches_do_not_change_watermarked_results(
    spark, odd_fleet, tmp_path
):
    replay = Replay(spark, odd_fleet, "frame_log", slices=5)
    job = fleet.appending_job(
        replay.stream,
        str(tmp_path),
        "sessions",
        sessions.gap_sessions,
        replay.lateness(),
    )
    assert_matches_sql(
        replay.run(job).table("sessions"), history_sql.GAP_SESSIONS_SQL, odd_fleet
    )
    start_signals = list((tmp_path / "signals").glob("wake-*"))
    assert len(start_signals) == 2


def test_smaller_micro_batches_do_not_change_on_time_sessions(
    spark, odd_fleet, tmp_path
):
    replay = Replay(spark, odd_fleet, "frame_log", slices=4)
    job = replay.run(late.on_time_sessions_job(replay.stream, str(tmp_path)))
    assert_matches_sql(job.table("sessions"), live_sql.ON_TIME_SESSIONS_SQL, odd_fleet)
    with pytest.raises(FileExistsError):
        replay.run(job)


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (live.stream_capped_sessions, history_sql.CAPPED_SESSIONS_SQL),
        (live.stream_motion_alerts, live_sql.MOTION_ALERTS_SQL),
        (live.stream_camera_status, live_sql.CAMERA_STATUS_SQL),
        (live.stream_gap_sessions, history_sql.GAP_SESSIONS_SQL),
        (live.stream_site_activity, live_sql.SITE_ACTIVITY_SQL),
        (live.stream_confirmed_motion, live_sql.CONFIRMED_MOTION_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restart_recovers_open_sessions_and_windows(
    spark, odd_fleet, tmp_path, plan, sql
):
    """With no late frames, the watermark is exactly at the batch boundary when the job stops."""
    log_rows = read_table_rows(odd_fleet, "frame_log")
    on_time_rows = [row | {"arrived_at": row["ts"]} for row in log_rows if row["ts"]]
    input_dir = write_tables(
        tmp_path, frame_log=on_time_rows, cameras=read_table_rows(odd_fleet, "cameras")
    )
    assert_matches_sql(plan(spark, input_dir), sql, input_dir)
