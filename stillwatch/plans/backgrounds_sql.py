"""Equivalent DuckDB query for the only plan in `backgrounds` that needs no image processing."""

BACKGROUND_AUDIT_SQL = """
WITH
images AS (
    SELECT *, coalesce(least(width, height) >= 16
                       AND octet_length(pixels) = 3 * width::BIGINT * height, false) AS sound
    FROM frame_images),
stored AS (
    SELECT *, coalesce(least(width, height) >= 16
                       AND octet_length(pixels) = width::BIGINT * height, false) AS sound
    FROM backgrounds),
known AS (
    SELECT camera_id FROM images UNION SELECT camera_id FROM stored
    UNION SELECT camera_id FROM cameras)
SELECT camera_id, camera_id IN (SELECT camera_id FROM cameras) AS registered,
       CASE b.sound WHEN true THEN 'sound' WHEN false THEN 'damaged' ELSE 'missing' END
           AS background,
       count(image_id) AS images,
       count(*) FILTER (NOT i.sound) AS unsound_images,
       count(*) FILTER (i.sound AND b.sound AND (i.width, i.height) != (b.width, b.height))
           AS wrong_size_images,
       count(*) FILTER (i.sound AND b.sound AND (i.width, i.height) = (b.width, b.height))
           AS matched_images
FROM known LEFT JOIN stored b USING (camera_id) LEFT JOIN images i USING (camera_id)
GROUP BY camera_id, b.sound
"""
