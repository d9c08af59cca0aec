"""Tests for incremental loads into the session table."""

from datetime import date

import pytest

from stillwatch.jobs.loads import SessionLoader
from tests.made_up import make_log_entry
from tests.support import create_df, to_offset_seconds, collect_rows

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (3, 10, 17))


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that runs each load with a new loader, simulating a restart from disk."""

    def run_load(week, rows):
        loader = SessionLoader(spark, str(tmp_path))
        loader.load(create_df(spark, rows, "frame_log"), week)
        return [
            (
                to_offset_seconds(row["start_time"]),
                row["events_processed"],
                row["changed_week"],
            )
            for row in collect_rows(loader.sessions().orderBy("start_time"))
        ]

    return run_load


def test_late_frames_shift_and_remove_sessions(load):
    initial_rows = [
        make_log_entry(frame_id, seconds)
        for frame_id, seconds in enumerate([50, 100, 150, 200, 900, 2_000])
    ]
    initial_sessions = load(FIRST, initial_rows)
    assert initial_sessions == [
        (50, 3, FIRST),
        (200, 1, FIRST),
        (900, 1, FIRST),
        (2_000, 1, FIRST),
    ]
    late_rows = [
        make_log_entry(10, 0),
        make_log_entry(11, 900.5, movement=False),
        make_log_entry(12, 2_000.5),
    ]
    updated_sessions = [(0, 3, SECOND), (150, 2, SECOND), (2_000, 1, FIRST)]
    assert load(SECOND, late_rows) == updated_sessions
    assert load(SECOND, late_rows) == updated_sessions
    assert load(FIRST, initial_rows) == updated_sessions
    assert load(THIRD, [make_log_entry(13, None)]) == updated_sessions


def test_rejects_out_of_order_weeks(load):
    load(SECOND, [make_log_entry(0, 0)])
    with pytest.raises(ValueError, match="2025-03-10"):
        load(FIRST, [make_log_entry(1, 5)])
