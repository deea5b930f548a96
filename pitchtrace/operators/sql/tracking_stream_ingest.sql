-- Data elements of every good line of every file.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH parsed AS (
    SELECT regexp_extract(file_name, '^(.*)_tracking[.]txt$', 1) AS match_id, line,
           from_json(CASE WHEN json_valid(line) THEN line END, '{"frame":"BIGINT","timestamp":"VARCHAR","period":"BIGINT","possession":{"group":"VARCHAR","trackable_object":"BIGINT"},"image_corners_projection":["DOUBLE"],"data":[{"track_id":"BIGINT","trackable_object":"BIGINT","x":"DOUBLE","y":"DOUBLE","z":"DOUBLE"}]}') AS r
    FROM tracking_lines
    WHERE NOT regexp_full_match(line, '\s*')
      AND json_type(CASE WHEN json_valid(line) THEN json(line) END) = 'OBJECT'
),
good AS (
    SELECT * FROM parsed
    WHERE r.frame IS NOT NULL AND r.possession IS NOT NULL AND r.image_corners_projection IS NOT NULL
      AND NOT (len(r.image_corners_projection) BETWEEN 1 AND 7) AND r.data IS NOT NULL
)
SELECT r.frame AS frame, match_id, d.track_id AS track_id, d.trackable_object AS trackable_object,
       d.x AS x, d.y AS y, d.z AS z
FROM (SELECT match_id, r, unnest(r.data) AS d FROM good)
