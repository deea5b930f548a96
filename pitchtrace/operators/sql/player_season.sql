-- Season totals per player over the match documents and the tracking.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH steps AS (
    SELECT match_id, trackable_object, frame,
           SQRT((x - LAG(x) OVER w) * (x - LAG(x) OVER w) + (y - LAG(y) OVER w) * (y - LAG(y) OVER w)) AS step
    FROM trackable_object
    WHERE z IS NULL AND trackable_object IS NOT NULL
    WINDOW w AS (PARTITION BY match_id, trackable_object ORDER BY frame ASC NULLS FIRST, track_id ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST)
),
sums AS (
    SELECT *, SUM(step) OVER (PARTITION BY match_id, trackable_object ORDER BY frame RANGE BETWEEN CURRENT ROW AND 3000 FOLLOWING) AS sum_distance FROM steps
),
tracked AS (
    SELECT match_id, trackable_object, coalesce(sum(step), 0.0) AS total_distance, max(sum_distance) AS max_distance FROM sums GROUP BY ALL
),
named AS (
    SELECT CAST(json_extract(document, '$.competition_edition.season.id') AS BIGINT) AS season_id, json_extract_string(document, '$.id') AS match_id,
           json_extract_string(document, '$.date_time') AS date_time,
           unnest(from_json(json_extract(document, '$.players'), '[{"id":"BIGINT","short_name":"VARCHAR","trackable_object":"BIGINT",
                  "goal":"BIGINT","yellow_card":"BIGINT","red_card":"BIGINT"}]')) AS p
    FROM match_documents
),
appearances AS (
    SELECT season_id, match_id, p.id AS player_id, max(p.goal) AS goals, max(p.yellow_card) AS yellow_cards, max(p.red_card) AS red_cards,
           list_distinct(list(p.trackable_object)) AS objects
    FROM named WHERE match_id IS NOT NULL AND p.id IS NOT NULL GROUP BY ALL
),
played AS (
    SELECT a.season_id, a.match_id, a.player_id, any_value(goals) AS goals, any_value(yellow_cards) AS yellow_cards, any_value(red_cards) AS red_cards,
           count(t.match_id) > 0 AS is_tracked, sum(total_distance) AS total_distance, max(max_distance) AS max_distance
    FROM appearances a LEFT JOIN tracked t ON a.match_id = t.match_id AND list_contains(a.objects, t.trackable_object) GROUP BY ALL
),
names AS (
    SELECT season_id, p.id AS player_id, p.short_name AS short_name FROM named
    QUALIFY row_number() OVER (PARTITION BY season_id, p.id ORDER BY date_time DESC NULLS LAST, p.short_name DESC NULLS LAST) = 1
)
SELECT p.season_id, p.player_id, any_value(n.short_name) AS short_name, count(*) AS n_matches, count(*) FILTER (is_tracked) AS n_tracked,
       coalesce(sum(total_distance), 0.0) AS total_distance, max(max_distance) AS max_distance, CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals,
       CAST(coalesce(sum(yellow_cards), 0) AS BIGINT) AS yellow_cards, CAST(coalesce(sum(red_cards), 0) AS BIGINT) AS red_cards
FROM played p LEFT JOIN names n ON n.season_id IS NOT DISTINCT FROM p.season_id AND n.player_id = p.player_id
GROUP BY p.season_id, p.player_id
