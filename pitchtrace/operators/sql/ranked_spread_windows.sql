-- Buckets ranked per match by total, nulls last, then window_id.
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
)
SELECT match_id, window_id, CAST(total_micros AS DOUBLE) / 1000000 AS total_distance, initial_frame, final_frame,
       CAST(ROW_NUMBER() OVER (PARTITION BY match_id ORDER BY total_micros DESC NULLS LAST, window_id) AS INTEGER)
           AS rank
FROM buckets
