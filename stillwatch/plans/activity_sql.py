"""Equivalent DuckDB queries for the plans in `activity`."""

from stillwatch.plans.history_sql import (
    CAPPED_SESSIONS_SQL,
    GAP_SESSIONS_SQL,
    LOG_SAMPLES_SQL,
    RUN_SESSIONS_SQL,
    build_utc_date_sql,
)

NEIGHBOUR_PAIRS_SQL = """
SELECT DISTINCT * FROM (SELECT camera_id, unnest(neighbours) AS neighbour_id FROM cameras)
WHERE neighbour_id != camera_id
"""

_UNNEST_SECONDS_SQL = (
    "unnest(generate_series(epoch(start_time)::BIGINT, epoch(end_time)::BIGINT))"
)

HOURLY_OCCUPANCY_SQL = f"""
SELECT camera_id, to_timestamp(hour * 3600) AS hour_start, samples,
       coalesce(seconds, 0) AS motion_seconds, coalesce(started, 0) AS sessions_started,
       motion_seconds / 3600 AS occupancy
FROM (SELECT camera_id, s // 3600 AS hour, count(*) AS samples
      FROM ({LOG_SAMPLES_SQL}) GROUP BY ALL)
LEFT JOIN (
    SELECT camera_id, s // 3600 AS hour, count(*) AS seconds,
           count(*) FILTER (s = epoch(start_time)) AS started
    FROM (SELECT *, {_UNNEST_SECONDS_SQL} AS s FROM ({GAP_SESSIONS_SQL}))
    GROUP BY ALL) USING (camera_id, hour)
"""

SITE_ACTIVITY_ROLLUP_SQL = f"""
SELECT ['camera_day', 'site_day', 'site', 'all'][
           1 + grouping(site_id) + grouping(session_date) + grouping(camera_id)] AS grain,
       site_id, session_date, camera_id, count(*) AS sessions,
       count(*) FILTER (reason = 'Max Duration') AS capped,
       count(DISTINCT camera_id) AS active_cameras, sum(duration)::BIGINT AS total_duration,
       sum(events_processed)::BIGINT AS events_processed
FROM (SELECT *, {build_utc_date_sql("start_time")} AS session_date
      FROM ({CAPPED_SESSIONS_SQL}) LEFT JOIN cameras USING (camera_id))
GROUP BY ROLLUP (site_id, session_date, camera_id)
HAVING count(*) > 0
"""

LONGEST_SESSIONS_SQL = f"""
SELECT site_id,
       row_number() OVER (PARTITION BY site_id ORDER BY duration DESC, start_time, camera_id)::INT
           AS place,
       camera_id, place_name, start_time, duration, events_processed, reason
FROM ({RUN_SESSIONS_SQL}) JOIN cameras USING (camera_id)
WHERE site_id IS NOT NULL
QUALIFY place <= 3
"""

SITE_PEAK_CONCURRENCY_SQL = f"""
SELECT site_id, count(DISTINCT camera_id) AS active_cameras, max(together) AS peak_cameras,
       to_timestamp(first(s ORDER BY together DESC, s)) AS peak_at,
       count(DISTINCT s) AS motion_seconds,
       count(DISTINCT s) FILTER (together > 1) AS shared_seconds
FROM (
    SELECT *, count(*) OVER (PARTITION BY site_id, s) AS together
    FROM (SELECT site_id, camera_id, {_UNNEST_SECONDS_SQL} AS s
          FROM ({CAPPED_SESSIONS_SQL}) JOIN cameras USING (camera_id) WHERE site_id IS NOT NULL))
GROUP BY site_id
"""

CAMERA_HANDOFFS_SQL = f"""
WITH starts AS MATERIALIZED (SELECT camera_id, epoch_us(start_time) AS t FROM ({RUN_SESSIONS_SQL}))
SELECT camera_id, neighbour_id, count(t) AS sessions, count(lag) AS followed,
       avg(lag) / 1e6 AS mean_lag
FROM (
    SELECT pairs.camera_id, neighbour_id, own.t,
           min(other.t - own.t) FILTER (other.t - own.t BETWEEN 1 AND 30000000) AS lag
    FROM ({NEIGHBOUR_PAIRS_SQL}) pairs
    LEFT JOIN starts own ON own.camera_id = pairs.camera_id
    LEFT JOIN starts other ON other.camera_id = neighbour_id
    GROUP BY ALL)
GROUP BY camera_id, neighbour_id
"""

MOTION_INCIDENTS_SQL = f"""
WITH RECURSIVE
periods AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY start_time, camera_id) AS id FROM ({GAP_SESSIONS_SQL})),
listed AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other
    FROM periods a JOIN ({NEIGHBOUR_PAIRS_SQL}) pairs USING (camera_id)
    JOIN periods b ON b.camera_id = neighbour_id
                  AND a.start_time <= b.end_time AND b.start_time <= a.end_time),
links AS MATERIALIZED (FROM listed UNION SELECT other, one FROM listed),
reached(id, origin) AS (
    SELECT id, id FROM periods
    UNION
    SELECT other, origin FROM reached JOIN links ON id = one WHERE origin < other)
SELECT camera_id, start_time, min(start_time) OVER incident AS incident_start,
       arg_min(camera_id, id) OVER incident AS incident_camera,
       max(end_time) OVER incident AS incident_end, count(*) OVER incident AS incident_sessions,
       count(DISTINCT camera_id) OVER incident AS incident_cameras
FROM periods JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
WINDOW incident AS (PARTITION BY origin)
"""

UNUSUAL_SESSIONS_SQL = f"""
WITH
runs AS MATERIALIZED (
    SELECT *, epoch_us(end_time) - epoch_us(start_time) AS micros FROM ({RUN_SESSIONS_SQL})),
quartiles AS (
    SELECT camera_id, list(micros ORDER BY micros)[(count(*) + 3) // 4] AS low,
           list(micros ORDER BY micros)[(3 * count(*) + 3) // 4] AS high
    FROM runs GROUP BY camera_id HAVING count(*) >= 8)
SELECT camera_id, start_time, duration, low / 1e6 AS q1, high / 1e6 AS q3,
       (high + 3 * (high - low)) / 1e6 AS fence
FROM runs JOIN quartiles USING (camera_id)
WHERE micros > high + 3 * (high - low)
"""
