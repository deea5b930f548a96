-- First failing check of every non-blank line.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH lines AS (
    SELECT file_name, line_no,
           CASE WHEN json_valid(line) THEN json(line) END AS doc
    FROM tracking_lines
    WHERE NOT regexp_full_match(line, '\s*')
),
checked AS (
    SELECT file_name, line_no,
           CASE WHEN coalesce(json_type(doc), '') <> 'OBJECT' THEN 'not_json'
                WHEN coalesce(json_type(doc, '$.frame'), 'NULL') = 'NULL' THEN 'null_frame'
                WHEN coalesce(json_type(doc, '$.possession'), 'NULL') = 'NULL' THEN 'null_possession'
                WHEN coalesce(json_type(doc, '$.image_corners_projection'), 'NULL') = 'NULL' THEN 'null_corners'
                WHEN json_array_length(doc, '$.image_corners_projection') BETWEEN 1 AND 7 THEN 'corner_count'
                WHEN coalesce(json_type(doc, '$.data'), 'NULL') = 'NULL' THEN 'null_data'
           END AS reason
    FROM lines
)
SELECT file_name, line_no, reason FROM checked WHERE reason IS NOT NULL
