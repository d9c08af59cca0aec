"""Tests for sampling and sessionization, covering boundary cases and time block sizes."""

import json
from itertools import batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stillwatch.operators import sampling, sessions
from stillwatch.operators.ordered import with_previous_second
from stillwatch.plans import history, history_sql
from stillwatch.streaming.rules import SessionRule
from tests import brute_force
from tests.made_up import make_log_entry
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    create_df,
    to_offset_seconds,
    collect_rows,
    query_rows,
)

QUIET = "Inactivity"
CAPPED = "Max Duration"
STOPPED = "Movement Stopped"


def make_single_frame_sessions(*times):
    return [(time, time, 1, QUIET) for time in times]


# Case name -> (moving frame times, still frame times, expected capped and run sessions).
CASES = {
    "no motion": ([], [0, 1], [], []),
    "one frame": (
        [5.25],
        [],
        make_single_frame_sessions(5),
        make_single_frame_sessions(5.25),
    ),
    "still frame between": (
        [0.25, 1.75, 3.5],
        [2.5],
        [(0, 3, 3, QUIET)],
        [(0.25, 1.75, 2, STOPPED), *make_single_frame_sessions(3.5)],
    ),
    "motion sampled away": ([0.2], [0.8], [], []),
    "under the timeout": ([0, 29], [], [(0, 29, 2, QUIET)], [(0, 29, 2, QUIET)]),
    "timeout in whole seconds": (
        [0.75, 30.25],
        [],
        [(0, 30, 2, QUIET)],
        make_single_frame_sessions(0.75, 30.25),
    ),
    "still before the timeout": (
        [0],
        [29],
        make_single_frame_sessions(0),
        [(0, 0, 1, STOPPED)],
    ),
    "still at the timeout": (
        [0],
        [30],
        make_single_frame_sessions(0),
        make_single_frame_sessions(0),
    ),
    "under the gap": (
        [0, 59],
        [],
        [(0, 59, 2, QUIET)],
        make_single_frame_sessions(0, 59),
    ),
    "at the gap": (
        [0, 60],
        [],
        make_single_frame_sessions(0, 60),
        make_single_frame_sessions(0, 60),
    ),
    "deadlines tie": ([0, 20, 40, 60], [], [(0, 60, 4, QUIET)], [(0, 60, 4, QUIET)]),
    "limit comes first": (
        [0, 20, 40, 61],
        [],
        [(0, 61, 4, CAPPED)],
        [(0, 61, 4, QUIET)],
    ),
    "unbroken motion": (
        range(300),
        [],
        [(0, 119, 120, CAPPED), (120, 239, 120, CAPPED), (240, 299, 60, QUIET)],
        [(0, 299, 300, QUIET)],
    ),
    "limit restarts": (
        range(0, 301, 50),
        [],
        [(0, 100, 3, CAPPED), (150, 250, 3, CAPPED), *make_single_frame_sessions(300)],
        make_single_frame_sessions(*range(0, 301, 50)),
    ),
    "old limit does not count": (
        [0, 100, 125],
        [],
        [*make_single_frame_sessions(0), (100, 125, 2, QUIET)],
        [*make_single_frame_sessions(0), (100, 125, 2, QUIET)],
    ),
}

pauses = st.sampled_from([0, 0.5, 1, 1, 2, 3, 7, 12])
flags = st.sampled_from([1, 1, 1, 0, None])
history_strategy = st.lists(st.tuples(pauses, flags), min_size=30, max_size=120)
camera_histories_strategy = st.lists(history_strategy, min_size=4, max_size=8)


def make_log_entries(cameras):
    rows = []
    for camera_id, events in enumerate(cameras):
        time = 0
        for interval, flag in events:
            time += interval
            rows.append(
                make_log_entry(
                    len(rows),
                    time,
                    None if flag is None else bool(flag),
                    str(camera_id),
                )
            )
    return rows


def run_sampling(spark, rows):
    return sampling.sample_entries(create_df(spark, rows, "frame_log"))


@pytest.fixture(scope="module")
def case_sessions(spark):
    rows = [
        make_log_entry(0, time, flag, name)
        for name, (moving_times, still_times, _, _) in CASES.items()
        for flag, times in ((True, moving_times), (False, still_times))
        for time in times
    ]
    rules = (sessions.capped_sessions, sessions.run_sessions)
    return [
        collect_rows(rule(run_sampling(spark, rows)).orderBy("start_time"))
        for rule in rules
    ]


@pytest.mark.parametrize("name", CASES)
def test_boundary_case(case_sessions, name):
    for actual, expected in zip(case_sessions, CASES[name][2:]):
        case_rows = [session for session in actual if session["camera_id"] == name]
        spans = [
            (to_offset_seconds(s["start_time"]), to_offset_seconds(s["end_time"]))
            for s in case_rows
        ]
        assert [
            (*span, s["events_processed"], s["reason"])
            for span, s in zip(spans, case_rows)
        ] == expected


@settings(deadline=None, max_examples=12)
@given(
    camera_histories_strategy,
    st.integers(1, 14),
    st.integers(1, 40),
    st.sampled_from([3, 10, 25, 60]),
)
def test_capped_sessions_are_independent_of_block_size(
    spark, cameras, gap, max_duration, block_seconds
):
    rows = make_log_entries(cameras)
    actual = sessions.capped_sessions(
        run_sampling(spark, rows), gap, max_duration, block_seconds=block_seconds
    )
    samples = brute_force.sample_latest(rows, "entry_id")
    assert_same_rows(actual, brute_force.capped_sessions(samples, gap, max_duration))


@settings(deadline=None, max_examples=10)
@given(camera_histories_strategy, st.integers(1, 14), st.sampled_from([1, 3, 10, 60]))
def test_run_and_gap_sessions_are_independent_of_block_size(
    spark, cameras, gap, block_seconds
):
    rows = make_log_entries(cameras)
    samples = brute_force.sample_latest(rows, "entry_id")
    run_sessions_df = sessions.run_sessions(
        run_sampling(spark, rows), gap, block_seconds=block_seconds
    )
    assert_same_rows(run_sessions_df, brute_force.run_sessions(samples, gap))
    gap_sessions_df = sessions.gap_sessions(
        run_sampling(spark, rows), gap, block_seconds=block_seconds
    )
    uncapped_sessions = brute_force.capped_sessions(samples, gap, limit=10**6)
    assert_same_rows(
        gap_sessions_df.selectExpr("*", f"'{QUIET}' AS reason"), uncapped_sessions
    )


@settings(deadline=None)
@given(
    camera_histories_strategy,
    st.integers(1, 14),
    st.integers(1, 40),
    st.integers(1, 30),
)
def test_streaming_rules_are_independent_of_micro_batch_size(
    cameras, gap, max_duration, batch_size
):
    samples = brute_force.sample_latest(make_log_entries(cameras[:1]), "entry_id")
    events = [(round(s["ts"].timestamp() * 1e6), bool(s["movement"])) for s in samples]
    for rule, expected in (
        (
            SessionRule(gap, max_duration),
            brute_force.capped_sessions(samples, gap, max_duration),
        ),
        (
            SessionRule(gap, stops_when_still=True),
            brute_force.run_sessions(samples, gap),
        ),
    ):
        open_session, closed_sessions = None, []
        for micro_batch in batched([*events, (2**62, False)], batch_size):
            progress = rule.advance(
                open_session, *np.array(micro_batch).T, now=micro_batch[-1][0]
            )
            open_session = progress.still_open()
            closed_sessions += zip(*progress.closed_columns().values())
        assert [
            (start // 10**6, end // 10**6, *rest)
            for start, end, *rest in closed_sessions
        ] == [
            (
                int(row["start_time"].timestamp()),
                int(row["end_time"].timestamp()),
                row["events_processed"],
                row["reason"] == STOPPED,
            )
            for row in expected
        ]


@pytest.mark.parametrize(
    ("start", "every", "count"), [(0, 1, 13), (0.5, 1, 14), (0, 5, 3)]
)
def test_sampling_keeps_latest_frame_per_window(spark, start, every, count):
    rows = [make_log_entry(i, start + i / 25) for i in range(325)]
    samples = collect_rows(
        sampling.sample_latest(create_df(spark, rows, "frame_log"), every=every)
    )
    latest_by_window = {
        to_offset_seconds(row["ts"]) // every: row["frame_id"] for row in rows
    }
    assert len(samples) == count
    assert {
        to_offset_seconds(s["window_start"]) // every: s["frame_id"] for s in samples
    } == latest_by_window


def test_windows_are_half_open_and_ties_keep_later_frame(spark):
    rows = [
        make_log_entry(1, 0.999999),
        make_log_entry(2, 1.0),
        make_log_entry(8, 5.5),
        make_log_entry(7, 5.5),
        make_log_entry(9, None),
    ]
    assert sorted(
        row["frame_id"] for row in collect_rows(run_sampling(spark, rows))
    ) == [1, 2, 8]


def test_previous_second_is_found_across_blocks(spark):
    samples_df = run_sampling(
        spark, [make_log_entry(0, time) for time in (1.5, 9.5, 13, 18, 19, 20.5, 40)]
    )
    actual = collect_rows(
        with_previous_second(samples_df, ["camera_id"], 5, 10).orderBy("ts")
    )
    previous_seconds = [row["previous_second"] for row in actual]
    assert [s and s - BASE_TIME.timestamp() for s in previous_seconds] == [
        None,
        None,
        9,
        None,
        18,
        19,
        None,
    ]


def test_max_duration_must_be_positive(spark):
    with pytest.raises(ValueError, match="max_duration"):
        sessions.capped_sessions(run_sampling(spark, []), max_duration=0)


def test_session_descriptions(spark, data_dir):
    headlines = {
        ("capped", QUIET): "End session since no movement detected for 60 seconds.",
        ("capped", CAPPED): "End session since max duration of 2 minutes reached.",
        ("run", QUIET): "End session since no movement detected for 30 seconds.",
        ("run", STOPPED): "End session since movement stopped.",
    }
    expected = {
        (row["rule"], row["camera_id"], row["start_time"]): row
        for row in query_rows(history_sql.SESSIONS_BY_RULE_SQL, data_dir)
    }
    actual = collect_rows(history.session_descriptions(spark, data_dir))
    session_ids = set()
    for row in actual:
        session = expected.pop((row["rule"], row["camera_id"], row["start_time"]))
        headline, details = row["description"].split(" Here are the details: ")
        details = json.loads(details)
        session_ids.add(details.pop("session_id"))
        assert headline == row["headline"] == headlines[row["rule"], session["reason"]]
        assert details == {
            "start_time": session["start_time"].timestamp(),
            "end_time": session["end_time"].timestamp(),
            "duration": session["duration"],
            "events_processed": session["events_processed"],
            **({"reason": session["reason"]} if row["rule"] == "capped" else {}),
        }
    assert not expected
    assert len(session_ids) == len(actual)
