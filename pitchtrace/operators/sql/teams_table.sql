-- Home and away team objects of the documents.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT CAST(json_extract(document, '$.home_team.id') AS BIGINT) AS id,
       json_extract_string(document, '$.home_team.name') AS name,
       json_extract_string(document, '$.home_team.short_name') AS short_name,
       json_extract_string(document, '$.home_team.acronym') AS acronym
FROM match_documents
WHERE json_type(document, '$.home_team') = 'OBJECT'
UNION ALL
SELECT CAST(json_extract(document, '$.away_team.id') AS BIGINT) AS id,
       json_extract_string(document, '$.away_team.name') AS name,
       json_extract_string(document, '$.away_team.short_name') AS short_name,
       json_extract_string(document, '$.away_team.acronym') AS acronym
FROM match_documents
WHERE json_type(document, '$.away_team') = 'OBJECT'
