-- Distance from the previous row of the same trajectory (frame, track_id, x, y; nulls first).
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT match_id, trackable_object, frame, track_id, x, y,
       SQRT((x - LAG(x) OVER w) * (x - LAG(x) OVER w) + (y - LAG(y) OVER w) * (y - LAG(y) OVER w)) AS distance
FROM trackable_object
WHERE z IS NULL
WINDOW w AS (PARTITION BY match_id, trackable_object ORDER BY frame ASC NULLS FIRST, track_id ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST)
