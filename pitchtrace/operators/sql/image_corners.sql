-- First eight corner values of the listed raw records.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH listed AS (
    SELECT DISTINCT match_id, tracking_file FROM match_manifest
),
records AS (
    SELECT l.match_id, t.file_name, t.line_no, from_json(t.line, '{"frame":"BIGINT","timestamp":"VARCHAR","period":"BIGINT","possession":{"group":"VARCHAR","trackable_object":"BIGINT"},"image_corners_projection":["DOUBLE"],"data":[{"track_id":"BIGINT","trackable_object":"BIGINT","x":"DOUBLE","y":"DOUBLE","z":"DOUBLE"}]}') AS r
    FROM tracking_lines t
    JOIN listed l ON t.file_name = l.tracking_file
    WHERE NOT regexp_full_match(t.line, '\s*')
),
raw_observations AS (
    SELECT r.frame AS frame, match_id, d.track_id AS track_id, d.trackable_object AS trackable_object,
           d.x AS x, d.y AS y, d.z AS z
    FROM (SELECT match_id, r, unnest(r.data) AS d FROM records)
),
raw_frames AS (
    SELECT r.frame AS frame, match_id, r.timestamp AS timestamp, r.period AS period,
           r.possession.group AS possession_group, r.possession.trackable_object AS possession_trackable_object,
           r.image_corners_projection[1] AS a, r.image_corners_projection[2] AS b,
           r.image_corners_projection[3] AS c, r.image_corners_projection[4] AS d,
           r.image_corners_projection[5] AS e, r.image_corners_projection[6] AS f,
           r.image_corners_projection[7] AS g, r.image_corners_projection[8] AS h
    FROM records
)
SELECT match_id, frame, a, b, c, d, e, f, g, h FROM raw_frames
