-- Documented leaves of each document, players left out.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT CAST(json_extract(document, '$.id') AS BIGINT) AS id,
       CAST(json_extract(document, '$.home_team_score') AS BIGINT) AS home_team_score,
       CAST(json_extract(document, '$.away_team_score') AS BIGINT) AS away_team_score,
       json_extract_string(document, '$.date_time') AS date_time,
       json_extract_string(document, '$.status') AS status,
       CAST(json_extract(document, '$.stadium.id') AS BIGINT) AS stadium_id,
       json_extract_string(document, '$.stadium.name') AS stadium_name,
       json_extract_string(document, '$.stadium.city') AS stadium_city,
       json_extract_string(document, '$.stadium.capacity') AS stadium_capacity,
       CAST(json_extract(document, '$.home_team.id') AS BIGINT) AS home_team_id,
       json_extract_string(document, '$.home_team.name') AS home_team_name,
       json_extract_string(document, '$.home_team.short_name') AS home_team_short_name,
       json_extract_string(document, '$.home_team.acronym') AS home_team_acronym,
       CAST(json_extract(document, '$.away_team.id') AS BIGINT) AS away_team_id,
       json_extract_string(document, '$.away_team.name') AS away_team_name,
       json_extract_string(document, '$.away_team.short_name') AS away_team_short_name,
       json_extract_string(document, '$.away_team.acronym') AS away_team_acronym,
       CAST(json_extract(document, '$.home_team_coach.id') AS BIGINT) AS home_team_coach_id,
       json_extract_string(document, '$.home_team_coach.first_name') AS home_team_coach_first_name,
       json_extract_string(document, '$.home_team_coach.last_name') AS home_team_coach_last_name,
       CAST(json_extract(document, '$.away_team_coach.id') AS BIGINT) AS away_team_coach_id,
       json_extract_string(document, '$.away_team_coach.first_name') AS away_team_coach_first_name,
       json_extract_string(document, '$.away_team_coach.last_name') AS away_team_coach_last_name,
       CAST(json_extract(document, '$.competition_edition.id') AS BIGINT) AS competition_edition_id,
       json_extract_string(document, '$.competition_edition.name') AS competition_edition_name,
       CAST(json_extract(document, '$.competition_edition.competition.id') AS BIGINT) AS competition_edition_competition_id,
       json_extract_string(document, '$.competition_edition.competition.area') AS competition_edition_competition_area,
       json_extract_string(document, '$.competition_edition.competition.name') AS competition_edition_competition_name,
       json_extract_string(document, '$.competition_edition.competition.gender') AS competition_edition_competition_gender,
       json_extract_string(document, '$.competition_edition.competition.age_group') AS competition_edition_competition_age_group,
       CAST(json_extract(document, '$.competition_edition.season.id') AS BIGINT) AS competition_edition_season_id,
       CAST(json_extract(document, '$.competition_edition.season.start_year') AS BIGINT) AS competition_edition_season_start_year,
       CAST(json_extract(document, '$.competition_edition.season.end_year') AS BIGINT) AS competition_edition_season_end_year,
       json_extract_string(document, '$.competition_edition.season.name') AS competition_edition_season_name,
       CAST(json_extract(document, '$.competition_round.id') AS BIGINT) AS competition_round_id,
       json_extract_string(document, '$.competition_round.name') AS competition_round_name,
       CAST(json_extract(document, '$.competition_round.round_number') AS BIGINT) AS competition_round_round_number,
       CAST(json_extract(document, '$.competition_round.potential_overtime') AS BOOLEAN) AS competition_round_potential_overtime,
       CAST(json_extract(document, '$.ball.trackable_object') AS BIGINT) AS ball_trackable_object
FROM match_documents
