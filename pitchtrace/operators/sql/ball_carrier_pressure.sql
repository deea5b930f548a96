-- Distance of the nearest opponent while a player has the ball.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH members AS (
    SELECT DISTINCT match_id, p.trackable_object AS trackable_object, p.team_id AS team_id
    FROM (SELECT json_extract_string(document, '$.id') AS match_id, unnest(from_json(json_extract(document, '$.players'),
                 '[{"team_id":"BIGINT","trackable_object":"BIGINT"}]')) AS p
          FROM match_documents)
    WHERE p.trackable_object IS NOT NULL AND p.team_id IS NOT NULL
),
positions AS (
    SELECT DISTINCT match_id, frame, trackable_object, x, y
    FROM trackable_object
    WHERE z IS NULL AND isfinite(x) AND isfinite(y)
),
carriers AS (
    SELECT DISTINCT match_id, frame, possession_trackable_object AS trackable_object
    FROM timeframe
    WHERE possession_trackable_object IS NOT NULL
),
gaps AS (
    SELECT c.match_id, c.frame, c.trackable_object,
           MIN(SQRT((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) AS gap
    FROM carriers c
    JOIN positions a ON a.match_id = c.match_id AND a.frame = c.frame AND a.trackable_object = c.trackable_object
    JOIN positions b ON b.match_id = c.match_id AND b.frame = c.frame
    JOIN members m ON m.match_id = b.match_id AND m.trackable_object = b.trackable_object
    WHERE EXISTS (SELECT 1 FROM members o WHERE o.match_id = c.match_id AND o.trackable_object = c.trackable_object)
      AND NOT EXISTS (SELECT 1 FROM members o WHERE o.match_id = c.match_id AND o.trackable_object = c.trackable_object
                                                AND o.team_id = m.team_id)
    GROUP BY ALL
)
SELECT match_id, trackable_object, COUNT(*) AS n_frames, AVG(gap) AS mean_gap, MIN(gap) AS min_gap
FROM gaps
GROUP BY ALL
