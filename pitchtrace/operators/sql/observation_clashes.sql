-- Objects with several rows in one frame.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT match_id, frame, trackable_object, COUNT(*) AS n_rows,
       COUNT(DISTINCT track_id) AS n_tracks,
       COUNT(DISTINCT {'x': x, 'y': y}) AS n_positions
FROM trackable_object
WHERE trackable_object IS NOT NULL
GROUP BY match_id, frame, trackable_object
HAVING COUNT(*) >= 2
