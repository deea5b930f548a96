-- Team, goals, possession and distance of each side of a match.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH covered AS (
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
),
sides AS (
    SELECT file_name, json_extract_string(document, '$.id') AS match_id, side,
           CAST(json_extract_string(document, '$.' || side || '_team.id') AS BIGINT) AS team_id,
           json_extract_string(document, '$.' || side || '_team.name') AS team_name,
           CAST(json_extract_string(document, '$.' || side || '_team_score') AS BIGINT) AS goals
    FROM match_documents, (VALUES ('home'), ('away')) s(side)
),
listed AS (
    SELECT DISTINCT file_name, p.team_id AS team_id, p.trackable_object AS trackable_object
    FROM (SELECT file_name, unnest(from_json(json_extract(document, '$.players'),
                 '[{"team_id":"BIGINT","trackable_object":"BIGINT"}]')) AS p
          FROM match_documents)
)
SELECT s.match_id, s.side, s.team_id, s.team_name, s.goals,
       (SELECT COUNT(DISTINCT t.frame) FROM timeframe t
        WHERE t.match_id = s.match_id AND t.possession_group = s.side || ' team') / CAST(10 AS DOUBLE) AS possession_seconds,
       COUNT(c.trackable_object) AS n_players, COALESCE(SUM(c.total_distance), 0.0) AS total_distance
FROM sides s
LEFT JOIN listed l ON l.file_name = s.file_name AND l.team_id = s.team_id
LEFT JOIN covered c ON c.match_id = s.match_id AND c.trackable_object = l.trackable_object
WHERE s.match_id IN (SELECT match_id FROM timeframe)
GROUP BY s.file_name, s.match_id, s.side, s.team_id, s.team_name, s.goals
