-- Lines of the listed tracking files.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT l.match_id, t.file_name, t.line_no, t.line
FROM tracking_lines t
JOIN (SELECT DISTINCT match_id, tracking_file FROM match_manifest) l ON t.file_name = l.tracking_file
