-- Listed raw records as nested rows.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH listed AS (
    SELECT DISTINCT match_id, tracking_file FROM match_manifest
),
records AS (
    SELECT l.match_id, t.file_name, t.line_no, from_json(t.line, '{"frame":"BIGINT","timestamp":"VARCHAR","period":"BIGINT","possession":{"group":"VARCHAR","trackable_object":"BIGINT"},"image_corners_projection":["DOUBLE"],"data":[{"track_id":"BIGINT","trackable_object":"BIGINT","x":"DOUBLE","y":"DOUBLE","z":"DOUBLE"}]}') AS r
    FROM tracking_lines t
    JOIN listed l ON t.file_name = l.tracking_file
    WHERE NOT regexp_full_match(t.line, '\s*')
)
SELECT match_id, r.frame AS frame, r.timestamp AS timestamp, r.period AS period, r.possession AS possession,
       r.image_corners_projection AS image_corners_projection, r.data AS data
FROM records
