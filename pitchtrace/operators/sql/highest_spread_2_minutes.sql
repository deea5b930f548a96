-- Best bucket per match with its start clock and the clock 120 s later.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH pairs AS (
    SELECT a.match_id, a.frame,
           CAST(FLOOR(SQRT((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) * CAST(1000000 AS DOUBLE) + 0.5) AS BIGINT) AS distance_micros
    FROM trackable_object a
    JOIN trackable_object b ON a.match_id = b.match_id AND a.frame = b.frame AND a.trackable_object < b.trackable_object
),
buckets AS (
    SELECT match_id, CAST(FLOOR(frame / 1200) AS BIGINT) AS window_id,
           SUM(distance_micros) AS total_micros, MIN(frame) AS initial_frame, MAX(frame) AS final_frame
    FROM pairs
    GROUP BY ALL
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY match_id ORDER BY total_micros DESC NULLS LAST, window_id) AS rnk
    FROM buckets
),
clocks AS (
    SELECT DISTINCT match_id, frame, timestamp FROM timeframe
)
SELECT r.match_id, r.window_id, CAST(r.total_micros AS DOUBLE) / 1000000 AS max_distance,
       r.initial_frame, r.final_frame, c.timestamp AS initial_timestamp,
       CASE WHEN (CASE WHEN regexp_full_match(c.timestamp, '[0-9]{2,}:[0-5][0-9]:[0-5][0-9][.][0-9]{2}') THEN ((CAST(split_part(c.timestamp, ':', 1) AS BIGINT) * 60 + CAST(split_part(c.timestamp, ':', 2) AS BIGINT)) * 60 + CAST(substr(split_part(c.timestamp, ':', 3), 1, 2) AS BIGINT)) * 100 + CAST(substr(split_part(c.timestamp, ':', 3), 4, 2) AS BIGINT) END + 12000) IS NOT NULL THEN printf('%02d:%02d:%02d.%02d', (CASE WHEN regexp_full_match(c.timestamp, '[0-9]{2,}:[0-5][0-9]:[0-5][0-9][.][0-9]{2}') THEN ((CAST(split_part(c.timestamp, ':', 1) AS BIGINT) * 60 + CAST(split_part(c.timestamp, ':', 2) AS BIGINT)) * 60 + CAST(substr(split_part(c.timestamp, ':', 3), 1, 2) AS BIGINT)) * 100 + CAST(substr(split_part(c.timestamp, ':', 3), 4, 2) AS BIGINT) END + 12000) // 360000, ((CASE WHEN regexp_full_match(c.timestamp, '[0-9]{2,}:[0-5][0-9]:[0-5][0-9][.][0-9]{2}') THEN ((CAST(split_part(c.timestamp, ':', 1) AS BIGINT) * 60 + CAST(split_part(c.timestamp, ':', 2) AS BIGINT)) * 60 + CAST(substr(split_part(c.timestamp, ':', 3), 1, 2) AS BIGINT)) * 100 + CAST(substr(split_part(c.timestamp, ':', 3), 4, 2) AS BIGINT) END + 12000) % 360000) // 6000, ((CASE WHEN regexp_full_match(c.timestamp, '[0-9]{2,}:[0-5][0-9]:[0-5][0-9][.][0-9]{2}') THEN ((CAST(split_part(c.timestamp, ':', 1) AS BIGINT) * 60 + CAST(split_part(c.timestamp, ':', 2) AS BIGINT)) * 60 + CAST(substr(split_part(c.timestamp, ':', 3), 1, 2) AS BIGINT)) * 100 + CAST(substr(split_part(c.timestamp, ':', 3), 4, 2) AS BIGINT) END + 12000) % 6000) // 100, (CASE WHEN regexp_full_match(c.timestamp, '[0-9]{2,}:[0-5][0-9]:[0-5][0-9][.][0-9]{2}') THEN ((CAST(split_part(c.timestamp, ':', 1) AS BIGINT) * 60 + CAST(split_part(c.timestamp, ':', 2) AS BIGINT)) * 60 + CAST(substr(split_part(c.timestamp, ':', 3), 1, 2) AS BIGINT)) * 100 + CAST(substr(split_part(c.timestamp, ':', 3), 4, 2) AS BIGINT) END + 12000) % 100) END AS final_timestamp
FROM ranked r
LEFT JOIN clocks c ON c.match_id = r.match_id AND c.frame = r.initial_frame
WHERE r.rnk = 1
ORDER BY match_id, window_id, initial_timestamp
