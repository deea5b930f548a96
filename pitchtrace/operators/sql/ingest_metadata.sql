-- Row and column counts of the six metadata tables of the listed documents.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH listed_docs AS (
    SELECT document FROM match_documents
    WHERE file_name IN (SELECT metadata_file FROM match_manifest)
),
meta_shapes AS (
    SELECT 'matches' AS table_name, COUNT(*) AS n_rows, CAST(39 AS BIGINT) AS n_cols FROM listed_docs
    UNION ALL
    SELECT 'stadiums', COUNT(*) FILTER (WHERE json_type(document, '$.stadium') = 'OBJECT'), 4 FROM listed_docs
    UNION ALL
    SELECT 'teams', COUNT(*) FILTER (WHERE json_type(document, '$.home_team') = 'OBJECT')
                    + COUNT(*) FILTER (WHERE json_type(document, '$.away_team') = 'OBJECT'), 4 FROM listed_docs
    UNION ALL
    SELECT 'coaches', COUNT(*) FILTER (WHERE json_type(document, '$.home_team_coach') = 'OBJECT')
                      + COUNT(*) FILTER (WHERE json_type(document, '$.away_team_coach') = 'OBJECT'), 3 FROM listed_docs
    UNION ALL
    SELECT 'competition', COUNT(*) FILTER (WHERE json_type(document, '$.competition_edition.competition') = 'OBJECT'), 5
    FROM listed_docs
    UNION ALL
    SELECT 'players', COALESCE(SUM(json_array_length(document, '$.players')), 0), 19 FROM listed_docs
)
SELECT * FROM meta_shapes
