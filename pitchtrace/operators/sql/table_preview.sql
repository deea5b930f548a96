-- First 30 observations in a total order.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT * FROM trackable_object
ORDER BY match_id ASC NULLS FIRST, frame ASC NULLS FIRST, track_id ASC NULLS FIRST,
         trackable_object ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST, z ASC NULLS FIRST
LIMIT 30
