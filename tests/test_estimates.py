"""Test sketch-based approximate aggregates against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from stillwatch.plans import estimates, history_sql
from tests.support import collect_rows, query_rows, read_table_rows


def assert_close_in_rank(rows, key_col, count_col, value_col, groups):
    assert len(rows) == 3 * len(groups)
    for row in rows:
        values = sorted(groups[row[key_col]])
        min_rank = bisect_left(values, row[value_col]) + 1
        max_rank = bisect_right(values, row[value_col])
        target_rank = row["percent"] * len(values) / 100
        tolerance = len(values) / 200 + 1
        assert row[count_col] == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def load_timestamped_entries(data_dir):
    return [row for row in read_table_rows(data_dir, "frame_log") if row["ts"]]


def test_duration_quantiles(spark, data_dir):
    durations_by_day = defaultdict(list)
    for session in query_rows(history_sql.RUN_SESSIONS_SQL, data_dir):
        for day in (session["start_time"].date(), None):
            durations_by_day[day].append(session["duration"])
    rows = collect_rows(estimates.approx_duration_quantiles(spark, data_dir))
    assert_close_in_rank(rows, "session_date", "sessions", "duration", durations_by_day)


def test_delay_quantiles(spark, data_dir):
    delays_by_camera = defaultdict(list)
    for row in load_timestamped_entries(data_dir):
        delays_by_camera[row["camera_id"]].append(
            (row["arrived_at"] - row["ts"]) // timedelta.resolution
        )
    rows = collect_rows(estimates.approx_delay_quantiles(spark, data_dir))
    assert_close_in_rank(
        rows, "camera_id", "deliveries", "delay_micros", delays_by_camera
    )


def test_active_cameras(spark, data_dir):
    entries_by_period = defaultdict(list)
    for row in load_timestamped_entries(data_dir):
        day = row["ts"].date()
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ):
            entries_by_period[period].append(row)
    for row in collect_rows(estimates.approx_active_cameras(spark, data_dir)):
        entries = entries_by_period.pop((row["grain"], row["period_start"]))
        distinct_by_column = {
            "active_cameras": {e["camera_id"] for e in entries},
            "moving_cameras": {e["camera_id"] for e in entries if e["movement"]},
            "frames": {(e["camera_id"], e["ts"], e["frame_id"]) for e in entries},
        }
        assert row["deliveries"] == len(entries)
        for column, distinct_values in distinct_by_column.items():
            assert row[column] == pytest.approx(len(distinct_values), rel=0.03)
    assert not entries_by_period
