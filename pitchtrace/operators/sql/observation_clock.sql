-- The last known clock reading at or before each observation's frame.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH known AS (
    SELECT match_id, frame, max(timestamp) AS clock FROM clock_readings WHERE timestamp IS NOT NULL GROUP BY ALL
)
SELECT o.frame, o.match_id, o.track_id, o.trackable_object, o.x, o.y, o.z, k.clock, o.frame - k.frame AS age_frames
FROM trackable_object o ASOF LEFT JOIN known k ON o.match_id = k.match_id AND o.frame >= k.frame
