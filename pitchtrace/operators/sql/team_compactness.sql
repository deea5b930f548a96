-- Mean distance of a team's players from their centroid, per match and two-minute bucket.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH members AS (
    SELECT DISTINCT match_id, p.trackable_object AS trackable_object, p.team_id AS team_id
    FROM (SELECT json_extract_string(document, '$.id') AS match_id, unnest(from_json(json_extract(document, '$.players'),
                 '[{"team_id":"BIGINT","trackable_object":"BIGINT"}]')) AS p
          FROM match_documents)
    WHERE p.trackable_object IS NOT NULL AND p.team_id IS NOT NULL
),
positions AS (
    SELECT DISTINCT o.*, m.team_id
    FROM trackable_object o
    JOIN members m ON m.match_id = o.match_id AND m.trackable_object = o.trackable_object
    WHERE o.z IS NULL AND isfinite(o.x) AND isfinite(o.y)
),
centres AS (
    SELECT match_id, frame, team_id, AVG(x) AS x, AVG(y) AS y FROM positions GROUP BY ALL
)
SELECT p.match_id, CAST(FLOOR(p.frame / 1200) AS BIGINT) AS window_id, p.team_id,
       AVG(SQRT((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y))) AS mean_distance, COUNT(*) AS n_positions
FROM positions p
JOIN centres c ON c.match_id = p.match_id AND c.frame = p.frame AND c.team_id = p.team_id
GROUP BY ALL
