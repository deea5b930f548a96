-- Players of each document with the document id as text.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH players AS (
    SELECT json_extract_string(document, '$.id') AS match_id,
           unnest(from_json(json_extract(document, '$.players'), '[{"id":"BIGINT","first_name":"VARCHAR","last_name":"VARCHAR","short_name":"VARCHAR","number":"BIGINT","team_id":"BIGINT","trackable_object":"BIGINT","birthday":"VARCHAR","gender":"VARCHAR","role":{"id":"BIGINT","name":"VARCHAR","acronym":"VARCHAR"},"start_time":"VARCHAR","yellow_card":"BIGINT","red_card":"BIGINT","goal":"BIGINT","own_goal":"BIGINT","injured":"BOOLEAN"}]')) AS p
    FROM match_documents
)
SELECT p.id AS id, p.first_name AS first_name, p.last_name AS last_name, p.short_name AS short_name,
       p.number AS number, p.team_id AS team_id, p.trackable_object AS trackable_object, p.birthday AS birthday,
       p.gender AS gender, p.role.id AS role_id, p.role.name AS role_name, p.role.acronym AS role_acronym,
       p.start_time AS start_time, p.yellow_card AS yellow_card, p.red_card AS red_card, p.goal AS goal,
       p.own_goal AS own_goal, p.injured AS injured, match_id
FROM players
