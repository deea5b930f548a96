-- Total step distance per identified player and match.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH steps AS (
    SELECT match_id, trackable_object, frame, SQRT((x - LAG(x) OVER w) * (x - LAG(x) OVER w) + (y - LAG(y) OVER w) * (y - LAG(y) OVER w)) AS step
    FROM trackable_object
    WHERE z IS NULL AND trackable_object IS NOT NULL
    WINDOW w AS (PARTITION BY match_id, trackable_object ORDER BY frame ASC NULLS FIRST, track_id ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST)
)
SELECT match_id, trackable_object, COALESCE(SUM(step), 0.0) AS total_distance,
       COUNT(*) AS n_observations, MIN(frame) AS first_frame, MAX(frame) AS last_frame
FROM steps
GROUP BY match_id, trackable_object
