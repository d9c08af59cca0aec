"""Equivalent DuckDB queries for the plans in `health`."""

from stillwatch.plans.history_sql import LOG_SAMPLES_SQL
from stillwatch.plans.topic_sql import MESSAGE_SAMPLES_SQL

PRODUCER_RUNS_SQL = """
WITH
frames AS (
    SELECT camera_id, ts, frame_id, max(frame_rate) AS frame_rate,
           coalesce(frame_id <= lag(frame_id) OVER (PARTITION BY camera_id ORDER BY ts, frame_id),
                    true) AS opens
    FROM frame_log WHERE ts IS NOT NULL GROUP BY camera_id, ts, frame_id),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY camera_id ORDER BY ts, frame_id) AS run_no
    FROM frames)
SELECT camera_id, run_no, min(ts) AS start_time, max(ts) AS end_time,
       min(frame_id) AS first_frame_id, max(frame_id) AS last_frame_id, count(*) AS frames,
       last_frame_id - first_frame_id + 1 - count(*) AS lost_frames,
       (count(*) - 1) / nullif((epoch_us(end_time) - epoch_us(start_time)) / 1e6, 0)
           AS achieved_rate,
       max(frame_rate) AS declared_rate
FROM numbered
GROUP BY camera_id, run_no
"""

CAMERA_SILENCES_SQL = f"""
SELECT camera_id, ts AS silent_from, lead(ts) OVER w AS silent_until, lead(s) OVER w - s AS seconds,
       moving AS cut_motion, lead(frame_id) OVER w <= frame_id AS restarted
FROM ({LOG_SAMPLES_SQL})
WINDOW w AS (PARTITION BY camera_id ORDER BY s)
QUALIFY seconds >= 30
"""

FROZEN_FEEDS_SQL = f"""
SELECT camera_id, min(ts) AS start_time, max(ts) AS end_time, count(*) AS samples, payload_sha256
FROM (
    SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY s)
              - row_number() OVER (PARTITION BY camera_id, payload_sha256 ORDER BY s) AS run
    FROM ({MESSAGE_SAMPLES_SQL}))
GROUP BY camera_id, payload_sha256, run
HAVING count(*) >= 5
"""
