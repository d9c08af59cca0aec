"""DuckDB SQL for the results in `tuning` that do not require image processing."""

from stillwatch.plans.history_sql import LOG_SAMPLES_SQL, build_capped_sessions_sql

SAMPLING_LOSS_SQL = """
SELECT camera_id, interval_seconds, count(*) AS windows,
       count(*) FILTER (any_moving) AS motion_windows, count(*) FILTER (kept) AS kept_windows,
       1 - kept_windows / nullif(motion_windows, 0) AS loss_share
FROM (
    SELECT camera_id, interval_seconds, bool_or(movement) AS any_moving,
           last(movement ORDER BY ts, frame_id, entry_id) AS kept
    FROM (SELECT *, unnest([1, 2, 5, 10]) AS interval_seconds FROM frame_log WHERE ts IS NOT NULL)
    GROUP BY camera_id, interval_seconds, epoch_us(ts) // (interval_seconds * 1000000))
GROUP BY camera_id, interval_seconds
"""

SESSION_LIMIT_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT camera_id, {gap_seconds} AS gap_seconds, {limit_seconds} AS limit_seconds, count(*) AS sessions,
           count(*) FILTER (reason = 'Max Duration') AS capped,
           sum(duration)::BIGINT AS total_duration, max(duration) AS longest_duration
    FROM ({build_capped_sessions_sql(LOG_SAMPLES_SQL, gap_seconds, limit_seconds)})
    GROUP BY camera_id
    """ for gap_seconds in (30, 60, 90) for limit_seconds in (120, 300))

ENTRY_LATENESS_SQL = """
SELECT *, max(epoch_us(ts) // 1000000) OVER (PARTITION BY camera_id ORDER BY arrived_at, entry_id)
          - epoch_us(ts) // 1000000 AS seconds_behind
FROM (SELECT DISTINCT * FROM frame_log WHERE ts IS NOT NULL)
"""

LATENESS_PROFILE_SQL = f"""
SELECT camera_id, allowance_seconds, count(*) AS entries,
       count(*) FILTER (seconds_behind > allowance_seconds) AS dropped,
       count(*) FILTER (seconds_behind > allowance_seconds AND movement) AS dropped_moving
FROM (SELECT *, unnest([0, 1, 5, 30, 300, 3600]) AS allowance_seconds FROM ({ENTRY_LATENESS_SQL}))
GROUP BY camera_id, allowance_seconds
"""
