"""Equivalent DuckDB queries for the plans in `footage` that need no image processing."""


def _header_uint32_sql(offset: int) -> str:
    """Build SQL that reads the little-endian uint32 at byte ``offset`` of the hex-encoded header."""
    hex_digits = " || ".join(
        f"substr(header, {2 * (offset + i) + 1}, 2)" for i in (3, 2, 1, 0)
    )
    return f"try_cast('0x' || {hex_digits} AS BIGINT)"


READABLE_VIDEOS_SQL = f"""
SELECT video_id, width::INT AS width, height::INT AS height, frame_count,
       least(frame_count, (size - 224) // (8 + 3::HUGEINT * width * height))::BIGINT
           AS frames_present,
       rate / nullif(scale, 0) AS frame_rate
FROM (
    SELECT video_id, octet_length(file_bytes) AS size, hex(file_bytes[1:224]) AS header,
           {_header_uint32_sql(48)} AS frame_count, {_header_uint32_sql(64)} AS width, {_header_uint32_sql(68)} AS height,
           {_header_uint32_sql(128)} AS scale, {_header_uint32_sql(132)} AS rate
    FROM videos)
WHERE size >= 224 AND header[1:8] = hex('RIFF') AND header[17:24] = hex('AVI ')
  AND width >= 16 AND height >= 16
"""

VIDEO_CATALOG_SQL = f"""
SELECT video_id, camera_id, file_path,
       CASE WHEN width IS NULL THEN 'unreadable'
            WHEN frames_present < frame_count THEN 'truncated' ELSE 'ok' END AS status,
       width, height, frame_count, frames_present, frame_rate,
       frame_count / nullif(frame_rate, 0) AS duration
FROM videos LEFT JOIN ({READABLE_VIDEOS_SQL}) USING (video_id)
"""

DUPLICATE_UPLOADS_SQL = """
SELECT video_id, camera_id, file_path, octet_length(file_bytes) AS file_size,
       min(video_id) OVER alike AS original_id, count(*) OVER alike AS uploads
FROM videos
WHERE file_bytes IS NOT NULL
WINDOW alike AS (PARTITION BY md5(file_bytes))
QUALIFY video_id != original_id
"""
