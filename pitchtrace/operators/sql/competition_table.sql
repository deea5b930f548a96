-- Competition objects inside the competition editions.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT CAST(json_extract(document, '$.competition_edition.competition.id') AS BIGINT) AS id,
       json_extract_string(document, '$.competition_edition.competition.area') AS area,
       json_extract_string(document, '$.competition_edition.competition.name') AS name,
       json_extract_string(document, '$.competition_edition.competition.gender') AS gender,
       json_extract_string(document, '$.competition_edition.competition.age_group') AS age_group
FROM match_documents
WHERE json_type(document, '$.competition_edition.competition') = 'OBJECT'
