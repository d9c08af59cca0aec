"""DuckDB SQL for the results in `topic` that do not require image decoding."""

from stillwatch.plans.history_sql import (
    build_capped_sessions_sql,
    build_samples_sql,
    build_utc_date_sql,
)

CHECKED_RECORDS_SQL = """
SELECT *,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN text IS NULL OR camera_id IS NULL THEN 'bad_utf8'
            WHEN json_type(m) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN list_count([m->>'timestamp', m->>'frame_id', m->>'frame_rate',
                             m->>'frame_bytes']) < 4 THEN 'missing_field'
            WHEN json_type(m->'timestamp') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR try_cast(m->>'timestamp' AS DOUBLE) NOT BETWEEN 0 AND 4e9
              OR json_type(m->'frame_id') NOT IN ('BIGINT', 'UBIGINT')
              OR try_cast(m->>'frame_id' AS BIGINT) IS NULL
              OR json_type(m->'frame_rate') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR json_type(m->'frame_bytes') != 'VARCHAR' THEN 'bad_field'
            WHEN length(m->>'frame_bytes') % 4 != 0
              OR NOT regexp_full_match(m->>'frame_bytes', '[A-Za-z0-9+/]*={0,2}') THEN 'bad_base64'
       END AS error
FROM (
    SELECT *, try(decode(msg_value)) AS text, if(json_valid(text), text, NULL) AS m,
           if(msg_key IS NULL, 'video', try(decode(msg_key))) AS camera_id
    FROM frame_messages)
"""

MESSAGES_SQL = f"""
SELECT partition_no, log_offset, camera_id,
       try(to_timestamp((m->>'timestamp')::DOUBLE)) AS ts,
       try_cast(m->>'frame_id' AS BIGINT) AS frame_id,
       try_cast(m->>'frame_rate' AS DOUBLE) AS frame_rate,
       octet_length(try(from_base64(m->>'frame_bytes'))) AS payload_bytes,
       sha256(try(from_base64(m->>'frame_bytes'))) AS payload_sha256,
       CASE json_type(m->'movement')
            WHEN 'VARCHAR' THEN (m->>'movement') != ''
            ELSE (m->>'movement') NOT IN ('false', '0', '0.0', '-0.0', '[]', '{{}}')
       END AS movement,
       try_cast(m->>'timestamp' AS DOUBLE) AS sent
FROM ({CHECKED_RECORDS_SQL})
WHERE error IS NULL
"""

MESSAGE_SAMPLES_SQL = build_samples_sql(
    MESSAGES_SQL, ties="partition_no DESC, log_offset DESC"
)

DECODE_MESSAGES_SQL = f"SELECT * EXCLUDE (sent) FROM ({MESSAGES_SQL})"

MESSAGE_REJECTS_SQL = f"""
SELECT partition_no, log_offset, error, octet_length(msg_value) AS value_bytes
FROM ({CHECKED_RECORDS_SQL})
WHERE error IS NOT NULL
"""

FRAME_DESCRIPTIONS_SQL = f"""
SELECT camera_id, ts,
       printf('Received Frame %d (fps=%s) at %s with shape (%d,)',
              frame_id, frame_rate::VARCHAR, sent::VARCHAR, payload_bytes) AS description
FROM ({MESSAGE_SAMPLES_SQL})
"""

TOPIC_CAPPED_SESSIONS_SQL = f"""
SELECT *, sha256(concat_ws('/', 'capped', epoch_us(start_time), camera_id)) AS session_id
FROM ({build_capped_sessions_sql(MESSAGE_SAMPLES_SQL)})
"""

# A record is consumed on the earliest append date at or after its offset in the partition.
TOPIC_RESUMED_READS_SQL = f"""
SELECT read_date, partition_no, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) AS records, count(error) AS malformed
FROM (
    SELECT partition_no, log_offset, error,
           min({build_utc_date_sql("appended_at")})
               OVER (PARTITION BY partition_no ORDER BY log_offset DESC) AS read_date
    FROM ({CHECKED_RECORDS_SQL}))
GROUP BY read_date, partition_no
"""

PRUNED_ARCHIVE_SQL = f"""
WITH messages AS MATERIALIZED ({MESSAGES_SQL}),
sessions AS MATERIALIZED (
    {build_capped_sessions_sql(build_samples_sql("FROM messages", ties="partition_no DESC, log_offset DESC"))}),
frames AS MATERIALIZED (
    SELECT *, {build_utc_date_sql("ts")} AS frame_date FROM messages
    QUALIFY row_number() OVER (
        PARTITION BY camera_id, ts, frame_id ORDER BY partition_no DESC, log_offset DESC) = 1)
SELECT camera_id, frame_date,
       count(*) FILTER (NOT goes) AS kept, count(*) FILTER (goes) AS deleted,
       sum(if(goes, 0, payload_bytes))::BIGINT AS kept_bytes,
       sum(if(goes, payload_bytes, 0))::BIGINT AS freed_bytes
FROM (
    SELECT frames.*,
           movement IS FALSE AND start_time IS NULL
           AND frame_date < (SELECT {build_utc_date_sql("max(appended_at)")} FROM frame_messages) AS goes
    FROM frames LEFT JOIN sessions ON frames.camera_id = sessions.camera_id
         AND ts >= start_time AND epoch_us(ts) < epoch_us(end_time) + 1000000)
GROUP BY camera_id, frame_date
"""
