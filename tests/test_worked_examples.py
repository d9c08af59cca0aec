"""Tests for reports on a small synthetic site, with hand-computed expected results."""

import pytest

from stillwatch.plans import activity, health, history, live, tuning
from tests.brute_force import digest
from tests.made_up import make_log_entry, message, make_topic_record
from tests.support import BASE_TIME, at, collect_rows, write_tables

# Continuous motion for 130 s across the first hour boundary, one still frame, then motion again.
GATE_EVENTS = [(second, True) for second in range(3_550, 3_681, 10)] + [
    (3_685, False),
    (3_690, True),
]
YARD_EVENTS = [(3_590.5, True), (3_592, True), (3_700, False)]
UNKNOWN_CAMERA_EVENTS = [(10, True)]


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    frames = {"gate": GATE_EVENTS, "yard": YARD_EVENTS, "stray": UNKNOWN_CAMERA_EVENTS}
    frames = [
        (*frame, camera_id)
        for camera_id, camera_frames in frames.items()
        for frame in camera_frames
    ]
    return write_tables(
        tmp_path_factory.mktemp("site"),
        frame_log=[
            make_log_entry(entry_id, *frame) for entry_id, frame in enumerate(frames)
        ],
        cameras=[("gate", 1, "North gate"), ("yard", 1, None)],
    )


def table(df, *sort_columns):
    return [tuple(row.values()) for row in collect_rows(df.orderBy(*sort_columns))]


def test_session_rule_comparison(spark, site):
    assert table(
        history.session_rule_comparison(spark, site), "camera_id", "start_time"
    ) == [
        ("gate", at(3_550), 12, 1, 0, 12, False),
        ("gate", at(3_670), 3, 2, 1, 2, False),
        ("stray", at(10), 1, 1, 1, 1, True),
        ("yard", at(3_590), 2, 1, 1, 2, True),
    ]


def test_hourly_occupancy(spark, site):
    assert table(activity.hourly_occupancy(spark, site), "camera_id", "hour_start") == [
        ("gate", at(0), 5, 50, 1, 50 / 3_600),
        ("gate", at(3_600), 11, 91, 0, 91 / 3_600),
        ("stray", at(0), 1, 1, 1, 1 / 3_600),
        ("yard", at(0), 2, 3, 1, 3 / 3_600),
        ("yard", at(3_600), 1, 0, 0, 0),
    ]


def test_site_activity_rollup(spark, site):
    day = BASE_TIME.date()
    assert table(
        activity.site_activity_rollup(spark, site), "grain", "site_id", "camera_id"
    ) == [
        ("all", None, None, None, 4, 1, 3, 132, 18),
        ("camera_day", None, day, "stray", 1, 0, 1, 0, 1),
        ("camera_day", 1, day, "gate", 2, 1, 1, 130, 15),
        ("camera_day", 1, day, "yard", 1, 0, 1, 2, 2),
        ("site", None, None, None, 1, 0, 1, 0, 1),
        ("site", 1, None, None, 3, 1, 2, 132, 17),
        ("site_day", None, day, None, 1, 0, 1, 0, 1),
        ("site_day", 1, day, None, 3, 1, 2, 132, 17),
    ]


def test_longest_sessions(spark, site):
    assert table(activity.longest_sessions(spark, site), "place") == [
        (1, 1, "gate", "North gate", at(3_550), 130, 14, "Movement Stopped"),
        (1, 2, "yard", None, at(3_590.5), 1.5, 2, "Inactivity"),
        (1, 3, "gate", "North gate", at(3_690), 0, 1, "Inactivity"),
    ]


def test_stream_site_activity(spark, site):
    counts = [(7, 7, 2), (13, 13, 2), *[(19, 17, 2)] * 3, (12, 10, 1), (6, 4, 1)]
    expected = [
        (1, at(3_300 + 60 * minute), *window_counts)
        for minute, window_counts in enumerate(counts)
    ]
    assert table(live.stream_site_activity(spark, site), "window_start") == expected


def test_stream_camera_status(spark, site):
    assert table(live.stream_camera_status(spark, site), "camera_id") == [
        ("gate", at(3_690), 15, True, at(3_670), 3, at(3_750)),
        ("stray", at(10), 19, True, at(10), 1, at(70)),
        ("yard", at(3_700), 18, False, None, None, None),
    ]


def test_lateness_profile(spark, tmp_path):
    frames = [
        (100.9, True),
        (100.1, True),
        (99.9, False),
        (94, True),
        (400, None),
        (99, True),
    ]
    log_rows = [
        make_log_entry(n, *frame, arrived_at=at(n)) for n, frame in enumerate(frames)
    ]
    profile_df = tuning.lateness_profile(
        spark, write_tables(tmp_path, frame_log=[*log_rows, log_rows[3]])
    )
    dropped_by_lateness = {
        0: (3, 2),
        1: (2, 2),
        5: (2, 2),
        30: (1, 1),
        300: (1, 1),
        3_600: (0, 0),
    }
    assert table(profile_df, "allowance_seconds") == [
        ("gate", s, 6, *n) for s, n in dropped_by_lateness.items()
    ]


def test_producer_runs(spark, tmp_path):
    frames = [
        (0, 0, 2.0),
        (1, 1, 5.0),
        (1, 1, None),
        (8, 5, 2.0),
        (9, 0, None),
        (None, 1, 9.0),
    ]
    log_rows = [
        make_log_entry(n, s, frame_id=frame_id, frame_rate=rate)
        for n, (s, frame_id, rate) in enumerate(frames)
    ]
    assert table(
        health.producer_runs(spark, write_tables(tmp_path, frame_log=log_rows)),
        "run_no",
    ) == [
        ("gate", 1, at(0), at(8), 0, 5, 3, 3, 0.25, 5.0),
        ("gate", 2, at(9), at(9), 0, 0, 1, 0, None, None),
    ]


def test_frozen_feeds(spark, tmp_path):
    payloads = [b"a"] * 4 + [b"b"] + [b"a"] * 5
    records = [
        make_topic_record(n, message(1_000 * n, payload))
        for n, payload in enumerate(payloads)
    ]
    input_dir = write_tables(
        tmp_path, frame_messages=[*records, records[0] | {"log_offset": 99}]
    )
    expected = [("gate", at(5_000), at(9_000), 5, digest(b"a"))]
    assert table(health.frozen_feeds(spark, input_dir), "start_time") == expected
