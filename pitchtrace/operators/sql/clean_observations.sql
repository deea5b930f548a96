-- Observations without repeats, unknown players named by their track, one row per object and frame.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH once AS (
    SELECT DISTINCT frame, match_id, track_id, trackable_object, x, y, z FROM trackable_object
),
tracks AS (
    SELECT match_id, track_id, COUNT(*) AS track_rows,
           CASE WHEN COUNT(DISTINCT trackable_object) = 1 THEN MIN(trackable_object) END AS only_id
    FROM once
    GROUP BY match_id, track_id
),
named AS (
    SELECT o.* REPLACE (COALESCE(o.trackable_object, t.only_id) AS trackable_object), t.track_rows
    FROM once o
    JOIN tracks t ON t.match_id = o.match_id AND t.track_id = o.track_id
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY match_id, frame, trackable_object
                                 ORDER BY track_rows DESC, track_id, x NULLS FIRST, y NULLS FIRST, z NULLS FIRST) AS place
    FROM named
)
SELECT frame, match_id, track_id, trackable_object, x, y, z
FROM ranked
WHERE place = 1 OR trackable_object IS NULL
