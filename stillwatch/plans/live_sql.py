"""DuckDB SQL for the final results in `live` that have no equivalent batch query."""

from stillwatch.plans.activity_sql import NEIGHBOUR_PAIRS_SQL
from stillwatch.plans.footage_sql import READABLE_VIDEOS_SQL
from stillwatch.plans.history_sql import (
    CAPPED_SESSIONS_SQL,
    LOG_SAMPLES_SQL,
    build_capped_members_sql,
    build_capped_sessions_sql,
    build_samples_sql,
    build_utc_date_sql,
)
from stillwatch.plans.topic_sql import MESSAGES_SQL
from stillwatch.plans.tuning_sql import ENTRY_LATENESS_SQL

FRAME_ARCHIVE_SQL = f"""
SELECT camera_id, ts, frame_id, {build_utc_date_sql("ts")} AS frame_date,
       count(*) OVER (PARTITION BY camera_id, ts, frame_id) AS copies,
       frame_rate, movement, payload_sha256
FROM ({MESSAGES_SQL})
QUALIFY row_number() OVER (
    PARTITION BY camera_id, ts, frame_id ORDER BY partition_no DESC, log_offset DESC) = 1
"""

# Assumes that no frame is large enough to exceed the message size limit.
PUBLISHED_VIDEOS_SQL = f"""
SELECT video_id, camera_id,
       CASE WHEN width IS NULL THEN 'unreadable' WHEN start_ts IS NULL THEN 'no_start'
            WHEN coalesce(frame_rate, 0) = 0 THEN 'no_rate' ELSE 'published' END AS status,
       if(status = 'published', frames_present, 0) AS messages,
       if(messages > 0, start_ts, NULL) AS first_ts,
       first_ts + to_microseconds(round((messages - 1) * 1e6 / nullif(frame_rate, 0))::BIGINT)
           AS last_ts
FROM videos LEFT JOIN ({READABLE_VIDEOS_SQL}) USING (video_id)
"""

FINAL_SAMPLES_SQL = f"""
SELECT camera_id, to_timestamp(s) AS window_start, ts, frame_id, entry_id, movement
FROM ({LOG_SAMPLES_SQL})
"""

MOTION_ALERTS_SQL = f"""
SELECT camera_id, ts, frame_id, to_timestamp(s + 120) AS closes_by,
       s - lag(s) OVER (PARTITION BY camera_id ORDER BY s) AS quiet_seconds
FROM ({build_capped_members_sql(LOG_SAMPLES_SQL)})
QUALIFY s = first
"""

CAMERA_STATUS_SQL = f"""
WITH
samples AS MATERIALIZED ({LOG_SAMPLES_SQL}),
sessions AS MATERIALIZED (
    SELECT *, least(end_time + INTERVAL 60 SECOND, start_time + INTERVAL 120 SECOND) AS closes_at
    FROM ({build_capped_sessions_sql("FROM samples")}))
SELECT latest.camera_id, ts AS last_ts, frame_id AS last_frame_id, moving,
       start_time AS open_since, events_processed AS open_events, closes_at
FROM (SELECT DISTINCT ON (camera_id) * FROM samples ORDER BY s DESC) latest
LEFT JOIN sessions ON sessions.camera_id = latest.camera_id AND closes_at > ts
"""

SESSION_METRICS_SQL = f"""
SELECT to_timestamp(epoch_us(end_time) // 3600000000 * 3600) AS hour_start,
       count(*) AS sessions_processed, count(*) FILTER (reason = 'Max Duration') AS capped,
       sum(events_processed)::BIGINT AS events_processed, sum(duration)::BIGINT AS duration_sum,
       min(duration) AS duration_min, max(duration) AS duration_max, avg(duration) AS duration_mean
FROM ({CAPPED_SESSIONS_SQL})
GROUP BY hour_start
"""

SITE_ACTIVITY_SQL = f"""
SELECT site_id, to_timestamp((s // 60 - back) * 60) AS window_start, count(*) AS samples,
       count(*) FILTER (moving) AS moving_samples,
       count(DISTINCT camera_id) FILTER (moving) AS moving_cameras
FROM (SELECT *, unnest(range(5)) AS back FROM ({LOG_SAMPLES_SQL})) JOIN cameras USING (camera_id)
WHERE site_id IS NOT NULL
GROUP BY site_id, window_start
"""

CONFIRMED_MOTION_SQL = f"""
WITH moving AS MATERIALIZED (FROM ({LOG_SAMPLES_SQL}) WHERE moving)
SELECT own.camera_id, own.ts, own.frame_id, count(DISTINCT neighbour_id) AS confirming_cameras,
       min(abs(apart)) AS nearest_seconds
FROM (SELECT *, unnest(range(-5, 6)) AS apart FROM moving) own
JOIN ({NEIGHBOUR_PAIRS_SQL}) pairs USING (camera_id)
JOIN moving other ON other.camera_id = neighbour_id AND other.s = own.s + apart
GROUP BY own.camera_id, own.ts, own.frame_id
"""

LATE_FRAMES_SQL = f"""
SELECT entry_id, camera_id, ts, movement, seconds_behind
FROM ({ENTRY_LATENESS_SQL})
WHERE seconds_behind > 0
"""

ON_TIME_SESSIONS_SQL = build_capped_sessions_sql(
    build_samples_sql(f"FROM ({ENTRY_LATENESS_SQL}) WHERE seconds_behind = 0")
)

LIVE_COUNTERS_SQL = f"""
WITH messages AS MATERIALIZED (
    SELECT *, epoch_us(ts) // 1000000 AS second,
           second < max(second) OVER (
               PARTITION BY camera_id ORDER BY appended_at, partition_no, log_offset) AS late
    FROM ({MESSAGES_SQL}) JOIN frame_messages USING (partition_no, log_offset)),
samples AS MATERIALIZED (
    {build_samples_sql("FROM messages WHERE NOT late", ties="partition_no DESC, log_offset DESC")}),
closed AS (
    SELECT camera_id, events_processed, duration
    FROM ({build_capped_sessions_sql("FROM samples")})
    JOIN (SELECT camera_id, max(second) AS reached FROM messages GROUP BY ALL) USING (camera_id)
    WHERE reached >= least(epoch(end_time) + 60, epoch(start_time) + 120))
SELECT camera_id, count(late) AS messages, count(*) FILTER (late) AS late_messages,
       count(*) FILTER (moving) AS events_received,
       coalesce(sum(events_processed), 0)::BIGINT AS events_processed,
       count(duration) AS sessions_processed, sum(duration)::BIGINT AS duration_sum,
       min(duration) AS duration_min, max(duration) AS duration_max, avg(duration) AS duration_mean
FROM (SELECT camera_id, late FROM messages
      UNION ALL BY NAME SELECT camera_id, moving FROM samples
      UNION ALL BY NAME FROM closed)
GROUP BY ROLLUP (camera_id)
HAVING count(*) > 0
"""
