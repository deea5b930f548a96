-- Sliding five-minute distance per player row with its whole-second clock.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH steps AS (
    SELECT match_id, trackable_object, frame, track_id, x, y, SQRT((x - LAG(x) OVER w) * (x - LAG(x) OVER w) + (y - LAG(y) OVER w) * (y - LAG(y) OVER w)) AS step
    FROM trackable_object
    WHERE z IS NULL
    WINDOW w AS (PARTITION BY match_id, trackable_object ORDER BY frame ASC NULLS FIRST, track_id ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST)
),
sums AS (
    SELECT *, SUM(step) OVER (PARTITION BY match_id, trackable_object ORDER BY frame RANGE BETWEEN CURRENT ROW AND 3000 FOLLOWING) AS sum_distance FROM steps
),
clocks AS (
    SELECT DISTINCT match_id, frame, CASE WHEN (centis - centis % 100) IS NOT NULL THEN printf('%02d:%02d:%02d.%02d', (centis - centis % 100) // 360000, ((centis - centis % 100) % 360000) // 6000, ((centis - centis % 100) % 6000) // 100, (centis - centis % 100) % 100) END AS timestamp
    FROM (SELECT match_id, frame, CASE WHEN regexp_full_match(timestamp, '[0-9]{2,}:[0-5][0-9]:[0-5][0-9][.][0-9]{2}') THEN ((CAST(split_part(timestamp, ':', 1) AS BIGINT) * 60 + CAST(split_part(timestamp, ':', 2) AS BIGINT)) * 60 + CAST(substr(split_part(timestamp, ':', 3), 1, 2) AS BIGINT)) * 100 + CAST(substr(split_part(timestamp, ':', 3), 4, 2) AS BIGINT) END AS centis FROM timeframe)
)
SELECT s.match_id, s.frame, s.trackable_object, c.timestamp, s.x, s.y, s.sum_distance AS "5min_sum_distance"
FROM sums s
LEFT JOIN clocks c ON c.match_id = s.match_id AND c.frame = s.frame
