"""DuckDB SQL for the results in `history`, plus query builders shared with other modules."""


def build_samples_sql(frames_sql: str, ties: str = "entry_id DESC") -> str:
    """Build a query for the latest frame per camera and epoch second ``s``."""
    return f"""
    SELECT *, coalesce(movement, false) AS moving, epoch_us(ts) // 1000000 AS s
    FROM ({frames_sql})
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY camera_id, s ORDER BY ts DESC, frame_id DESC, {ties}) = 1
    """


def build_utc_date_sql(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def build_capped_members_sql(
    samples_sql: str, gap_seconds: int = 60, limit_seconds: int = 120
) -> str:
    """Build a query that adds the session start ``first`` to moving samples via a per-camera fold."""
    return f"""
    SELECT camera_id, unnest(members, recursive := true), unnest(firsts) AS first
    FROM (
        SELECT camera_id, list({{'s': s, 'ts': ts, 'frame_id': frame_id}} ORDER BY s) AS members,
               list_reduce(
                   list([s, pause] ORDER BY s),
                   lambda known, next: list_append(
                       known, if(next[2] < {gap_seconds} AND next[1] < known[-1] + {limit_seconds},
                                 known[-1], next[1])),
                   []::BIGINT[]) AS firsts
        FROM (SELECT *, s - lag(s) OVER (PARTITION BY camera_id ORDER BY s) AS pause
              FROM ({samples_sql}) WHERE moving)
        GROUP BY camera_id)
    """


def build_capped_sessions_sql(
    samples_sql: str, gap_seconds: int = 60, limit_seconds: int = 120
) -> str:
    return f"""
    SELECT camera_id, to_timestamp(first) AS start_time, to_timestamp(max(s)) AS end_time,
           max(s) - first AS duration, count(*) AS events_processed,
           if(first + {limit_seconds} < max(s) + {gap_seconds}, 'Max Duration', 'Inactivity') AS reason
    FROM ({build_capped_members_sql(samples_sql, gap_seconds, limit_seconds)})
    GROUP BY camera_id, first
    """


def build_run_members_sql(samples_sql: str, keys: str = "camera_id") -> str:
    """Build a query that adds ``run_start`` and ``stops`` to moving samples.

    ``stops`` is true when the next sample is still and ends the run.
    """
    return f"""
    SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY {keys} ORDER BY s) AS run_start
    FROM (
        SELECT *,
               NOT coalesce(lag(moving) OVER w AND s - lag(s) OVER w < 30, false) AS opens,
               coalesce(NOT lead(moving) OVER w AND lead(s) OVER w - s < 30, false) AS stops
        FROM ({samples_sql})
        WINDOW w AS (PARTITION BY {keys} ORDER BY s))
    WHERE moving
    """


def build_run_sessions_sql(samples_sql: str, keys: str = "camera_id") -> str:
    return f"""
    SELECT {keys}, run_start AS start_time, max(ts) AS end_time,
           (epoch_us(max(ts)) - epoch_us(run_start)) / 1e6 AS duration,
           count(*) AS events_processed,
           if(bool_or(stops), 'Movement Stopped', 'Inactivity') AS reason
    FROM ({build_run_members_sql(samples_sql, keys)})
    GROUP BY {keys}, run_start
    """


LOG_SAMPLES_SQL = build_samples_sql("FROM frame_log")

SAMPLE_LATEST_SQL = f"""
SELECT camera_id, to_timestamp(s) AS window_start, ts, frame_id, entry_id, movement, frames
FROM ({LOG_SAMPLES_SQL})
JOIN (SELECT camera_id, epoch_us(ts) // 1000000 AS s,
             count(DISTINCT (ts, frame_id)) AS frames
      FROM frame_log GROUP BY ALL) USING (camera_id, s)
"""

CAPPED_SESSIONS_SQL = build_capped_sessions_sql(LOG_SAMPLES_SQL)

RUN_SESSIONS_SQL = build_run_sessions_sql(LOG_SAMPLES_SQL)

GAP_SESSIONS_SQL = f"""
SELECT camera_id, to_timestamp(min(s)) AS start_time, to_timestamp(max(s)) AS end_time,
       max(s) - min(s) AS duration, count(*) AS events_processed
FROM (
    SELECT *, count(*) FILTER (pause >= 60) OVER (PARTITION BY camera_id ORDER BY s) AS island
    FROM (SELECT *, s - lag(s) OVER (PARTITION BY camera_id ORDER BY s) AS pause
          FROM ({LOG_SAMPLES_SQL}) WHERE moving))
GROUP BY camera_id, island
"""

SESSION_FRAMES_SQL = f"""
WITH c AS MATERIALIZED ({build_capped_members_sql(LOG_SAMPLES_SQL)}),
     r AS MATERIALIZED ({build_run_members_sql(LOG_SAMPLES_SQL)})
SELECT camera_id, ts, c.frame_id, to_timestamp(first) AS capped_start,
       row_number() OVER (PARTITION BY camera_id, first ORDER BY ts) AS capped_position,
       run_start,
       row_number() OVER (PARTITION BY camera_id, run_start ORDER BY ts) AS run_position
FROM c JOIN r USING (camera_id, ts)
"""

SESSION_RULE_COMPARISON_SQL = f"""
SELECT camera_id, capped_start AS start_time, count(*) AS events_processed,
       count(DISTINCT run_start) AS runs,
       count(DISTINCT run_start) FILTER (shared = run_size) AS contained_runs,
       max(shared) AS largest_share,
       bool_or(shared = run_size AND shared = capped_size) AS same
FROM (
    SELECT *, count(*) OVER (PARTITION BY camera_id, run_start) AS run_size,
              count(*) OVER (PARTITION BY camera_id, capped_start) AS capped_size,
              count(*) OVER (PARTITION BY camera_id, run_start, capped_start) AS shared
    FROM ({SESSION_FRAMES_SQL}))
GROUP BY camera_id, capped_start
"""

SESSIONS_BY_RULE_SQL = f"""
SELECT 'capped' AS rule, * FROM ({CAPPED_SESSIONS_SQL})
UNION ALL
SELECT 'run' AS rule, * FROM ({RUN_SESSIONS_SQL})
"""

SESSION_COUNTERS_SQL = f"""
SELECT rule, camera_id, samples, events_received,
       coalesce(sum(events_processed), 0)::BIGINT AS events_processed,
       count(reason) AS sessions_processed,
       count(*) FILTER (reason = 'Inactivity') AS inactivity_sessions
FROM (SELECT unnest(['capped', 'run']) AS rule, camera_id, count(*) AS samples,
             count(*) FILTER (moving) AS events_received
      FROM ({LOG_SAMPLES_SQL}) GROUP BY camera_id)
LEFT JOIN ({SESSIONS_BY_RULE_SQL}) USING (rule, camera_id)
GROUP BY rule, camera_id, samples, events_received
"""

DURATION_STATS_SQL = f"""
SELECT rule, camera_id, count(*) AS sessions, sum(seconds)::BIGINT AS duration_sum,
       min(seconds) AS duration_min, max(seconds) AS duration_max, avg(seconds) AS duration_mean
FROM (SELECT *, floor(duration)::BIGINT AS seconds FROM ({SESSIONS_BY_RULE_SQL}))
GROUP BY GROUPING SETS ((rule, camera_id), (rule))
"""

_ARRIVAL_WEEK_SQL = f"date_trunc('week', {build_utc_date_sql('arrived_at')})::DATE"
_WEEKS_SQL = f"SELECT DISTINCT {_ARRIVAL_WEEK_SQL} AS week FROM frame_log"

# Fully recompute the sessions for each weekly load by adding the week to the camera key.
_ENTRIES_BY_LOAD_SQL = f"""
SELECT * REPLACE ({{'id': camera_id, 'week': week}} AS camera_id)
FROM frame_log JOIN ({_WEEKS_SQL}) ON {_ARRIVAL_WEEK_SQL} <= week
"""

UPSERT_SESSIONS_SQL = f"""
SELECT * EXCLUDE (weeks, absent),
       list_min([w FOR w IN weeks IF w > coalesce(absent, '-infinity')]) AS changed_week
FROM (
    SELECT *, (SELECT max(week) FROM ({_WEEKS_SQL}) WHERE NOT list_contains(weeks, week)) AS absent
    FROM (
        SELECT camera_id.id AS camera_id, * EXCLUDE (camera_id), list(camera_id.week) AS weeks
        FROM ({build_capped_sessions_sql(build_samples_sql(_ENTRIES_BY_LOAD_SQL))})
        GROUP BY ALL))
WHERE absent IS NULL OR absent < list_max(weeks)
"""
