-- Seconds per match, player and 5 by 5 metre square.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT match_id, trackable_object, CAST(FLOOR(x / 5) AS BIGINT) AS cell_x, CAST(FLOOR(y / 5) AS BIGINT) AS cell_y,
       COUNT(DISTINCT frame) / CAST(10 AS DOUBLE) AS seconds
FROM trackable_object
WHERE trackable_object IS NOT NULL AND z IS NULL AND isfinite(x) AND isfinite(y)
GROUP BY ALL
