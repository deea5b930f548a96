-- Most intense windows with the matching players of the documents.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH best AS (
WITH players AS (
        SELECT * FROM trackable_object WHERE z IS NULL
    ),
    steps AS (
        SELECT match_id, trackable_object, frame,
               CAST(FLOOR(SQRT((x - LAG(x) OVER w) * (x - LAG(x) OVER w) + (y - LAG(y) OVER w) * (y - LAG(y) OVER w)) * CAST(1000000 AS DOUBLE) + 0.5) AS BIGINT) AS step
        FROM players
        WINDOW w AS (PARTITION BY match_id, trackable_object ORDER BY frame ASC NULLS FIRST, track_id ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST)
    ),
    sums AS (
        SELECT *, SUM(step) OVER (PARTITION BY match_id, trackable_object ORDER BY frame RANGE BETWEEN CURRENT ROW AND 3000 FOLLOWING) AS window_sum
        FROM steps
    ),
    peaks AS (
        SELECT *, MAX(window_sum) OVER (PARTITION BY match_id, trackable_object) AS best
        FROM sums
    ),
    winners AS (
        SELECT DISTINCT match_id, trackable_object, frame, best
        FROM peaks
        WHERE window_sum = best
    ),
    clocks AS (
        SELECT DISTINCT match_id, frame, centis - centis % 100 AS centis
        FROM (SELECT match_id, frame, CASE WHEN regexp_full_match(timestamp, '[0-9]{2,}:[0-5][0-9]:[0-5][0-9][.][0-9]{2}') THEN ((CAST(split_part(timestamp, ':', 1) AS BIGINT) * 60 + CAST(split_part(timestamp, ':', 2) AS BIGINT)) * 60 + CAST(substr(split_part(timestamp, ':', 3), 1, 2) AS BIGINT)) * 100 + CAST(substr(split_part(timestamp, ':', 3), 4, 2) AS BIGINT) END AS centis FROM timeframe)
    )
    SELECT w.match_id, w.trackable_object, w.frame,
           CASE WHEN (c.centis) IS NOT NULL THEN printf('%02d:%02d:%02d.%02d', (c.centis) // 360000, ((c.centis) % 360000) // 6000, ((c.centis) % 6000) // 100, (c.centis) % 100) END AS timestamp,
           CAST(w.best AS DOUBLE) / 1000000 AS max_distance,
           w.frame + 3000 AS final_frame,
           CASE WHEN (c.centis + 30000) IS NOT NULL THEN printf('%02d:%02d:%02d.%02d', (c.centis + 30000) // 360000, ((c.centis + 30000) % 360000) // 6000, ((c.centis + 30000) % 6000) // 100, (c.centis + 30000) % 100) END AS final_timestamp
    FROM winners w
    LEFT JOIN clocks c ON c.match_id = w.match_id AND c.frame = w.frame
    ORDER BY match_id, trackable_object, frame, timestamp
),
players AS (
    SELECT json_extract_string(document, '$.id') AS match_id, unnest(from_json(json_extract(document, '$.players'),
           '[{"id":"BIGINT","short_name":"VARCHAR","team_id":"BIGINT","trackable_object":"BIGINT"}]')) AS p
    FROM match_documents
)
SELECT b.*, p.p.id AS player_id, p.p.short_name AS short_name, p.p.team_id AS team_id
FROM best b
LEFT JOIN players p ON p.match_id = b.match_id AND p.p.trackable_object = b.trackable_object
