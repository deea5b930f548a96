-- Stadium objects of the documents.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT CAST(json_extract(document, '$.stadium.id') AS BIGINT) AS id,
       json_extract_string(document, '$.stadium.name') AS name,
       json_extract_string(document, '$.stadium.city') AS city,
       json_extract_string(document, '$.stadium.capacity') AS capacity
FROM match_documents
WHERE json_type(document, '$.stadium') = 'OBJECT'
