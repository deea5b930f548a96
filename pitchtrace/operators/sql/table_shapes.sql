-- Row and column counts of the input tables.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT 'trackable_object' AS table_name, COUNT(*) AS n_rows, 7 AS n_cols FROM trackable_object
UNION ALL SELECT 'timeframe', COUNT(*), 14 FROM timeframe
UNION ALL SELECT 'tracking_lines', COUNT(*), 3 FROM tracking_lines
UNION ALL SELECT 'match_documents', COUNT(*), 2 FROM match_documents
UNION ALL SELECT 'match_manifest', COUNT(*), 3 FROM match_manifest
