-- Largest sliding five-minute distance per trajectory.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH steps AS (
    SELECT match_id, trackable_object, frame, track_id, x, y, SQRT((x - LAG(x) OVER w) * (x - LAG(x) OVER w) + (y - LAG(y) OVER w) * (y - LAG(y) OVER w)) AS step
    FROM trackable_object
    WHERE z IS NULL
    WINDOW w AS (PARTITION BY match_id, trackable_object ORDER BY frame ASC NULLS FIRST, track_id ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST)
),
sums AS (
    SELECT *, SUM(step) OVER (PARTITION BY match_id, trackable_object ORDER BY frame RANGE BETWEEN CURRENT ROW AND 3000 FOLLOWING) AS sum_distance FROM steps
)
SELECT match_id, trackable_object, MAX(sum_distance) AS max_distance
FROM sums
GROUP BY match_id, trackable_object
HAVING MAX(sum_distance) IS NOT NULL
