-- Home and away coach objects of the documents.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT CAST(json_extract(document, '$.home_team_coach.id') AS BIGINT) AS id,
       json_extract_string(document, '$.home_team_coach.first_name') AS first_name,
       json_extract_string(document, '$.home_team_coach.last_name') AS last_name
FROM match_documents
WHERE json_type(document, '$.home_team_coach') = 'OBJECT'
UNION ALL
SELECT CAST(json_extract(document, '$.away_team_coach.id') AS BIGINT) AS id,
       json_extract_string(document, '$.away_team_coach.first_name') AS first_name,
       json_extract_string(document, '$.away_team_coach.last_name') AS last_name
FROM match_documents
WHERE json_type(document, '$.away_team_coach') = 'OBJECT'
