-- Provider B standings with text metrics coerced to integers.
WITH flagged AS (
    SELECT reply_id, run_id, source, endpoint, league_id, season, requested_at, http_status, latency_ms, body,
           CASE WHEN http_status IS DISTINCT FROM 200 OR body IS NULL OR NOT json_valid(body) THEN true
                WHEN source = 'sports_a' THEN json_type(body) <> 'OBJECT'
                     OR coalesce(CAST(json_extract(body, '$.errors') AS VARCHAR) NOT IN ('null', '[]', '{}', '""'), false)
                ELSE (json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'error'))
                     OR json_type(body) NOT IN ('OBJECT', 'ARRAY') END AS has_error
    FROM api_replies WHERE source IN ('sports_a', 'football_b')
),
good AS (
    SELECT *, CASE WHEN source = 'sports_a' THEN coalesce(json_array_length(body, '$.response'), 0)
                   ELSE coalesce(json_array_length(body), 0) END AS item_count
    FROM flagged WHERE NOT has_error
),
teams_a AS (
    SELECT reply_id, run_id, league_id, season, CAST(i AS INTEGER) AS pos,
           json_extract_string(body, '$.response[' || i || '].team.id') AS team_id,
           json_extract_string(body, '$.response[' || i || '].team.name') AS team_name,
           CASE WHEN json_type(body, '$.response[' || i || '].team.founded') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.response[' || i || '].team.founded') AS INTEGER) END AS founded_year,
           json_extract_string(body, '$.response[' || i || '].venue.name') AS stadium_name,
           json_extract_string(body, '$.response[' || i || '].venue.city') AS city
    FROM good, range(CAST(coalesce(json_array_length(body, '$.response'), 0) AS BIGINT)) AS t(i)
    WHERE source = 'sports_a' AND endpoint = 'teams'
),
standings_a AS (
    SELECT reply_id, run_id, league_id, season, CAST(i AS INTEGER) AS pos,
           json_extract_string(body, '$.response[0].league.standings[0][' || i || '].team.name') AS team_name,
           CASE WHEN json_type(body, '$.response[0].league.standings[0][' || i || '].rank') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.response[0].league.standings[0][' || i || '].rank') AS INTEGER) END AS table_position,
           CASE WHEN json_type(body, '$.response[0].league.standings[0][' || i || '].points') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.response[0].league.standings[0][' || i || '].points') AS INTEGER) END AS points,
           CASE WHEN json_type(body, '$.response[0].league.standings[0][' || i || '].all.played') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.response[0].league.standings[0][' || i || '].all.played') AS INTEGER) END AS games_played,
           CASE WHEN json_type(body, '$.response[0].league.standings[0][' || i || '].all.win') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.response[0].league.standings[0][' || i || '].all.win') AS INTEGER) END AS wins,
           CASE WHEN json_type(body, '$.response[0].league.standings[0][' || i || '].all.draw') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.response[0].league.standings[0][' || i || '].all.draw') AS INTEGER) END AS draws,
           CASE WHEN json_type(body, '$.response[0].league.standings[0][' || i || '].all.lose') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.response[0].league.standings[0][' || i || '].all.lose') AS INTEGER) END AS losses,
           CASE WHEN json_type(body, '$.response[0].league.standings[0][' || i || '].all.goals.for') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.response[0].league.standings[0][' || i || '].all.goals.for') AS INTEGER) END AS goals_for,
           CASE WHEN json_type(body, '$.response[0].league.standings[0][' || i || '].all.goals.against') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.response[0].league.standings[0][' || i || '].all.goals.against') AS INTEGER) END AS goals_against
    FROM good, range(CAST(coalesce(json_array_length(body, '$.response[0].league.standings[0]'), 0) AS BIGINT)) AS t(i)
    WHERE source = 'sports_a' AND endpoint = 'standings'
),
teams_b AS (
    SELECT reply_id, run_id, league_id, season, CAST(i AS INTEGER) AS pos,
           json_extract_string(body, '$[' || i || '].team_key') AS team_id,
           json_extract_string(body, '$[' || i || '].team_name') AS team_name,
           CASE WHEN regexp_full_match(json_extract_string(body, '$[' || i || '].team_founded'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(body, '$[' || i || '].team_founded') AS INTEGER) END AS founded_year,
           json_extract_string(body, '$[' || i || '].venue.venue_name') AS stadium_name,
           json_extract_string(body, '$[' || i || '].venue.venue_city') AS city
    FROM good, range(CAST(json_array_length(body) AS BIGINT)) AS t(i)
    WHERE source = 'football_b' AND endpoint = 'teams' AND json_type(body) = 'ARRAY'
),
standings_b AS (
    SELECT reply_id, run_id, league_id, season, CAST(i AS INTEGER) AS pos,
           json_extract_string(body, '$[' || i || '].team_name') AS team_name,
           coalesce(CASE WHEN regexp_matches(json_extract_string(body, '$[' || i || '].overall_league_position'), '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(body, '$[' || i || '].overall_league_position')) AS DOUBLE)) AS INTEGER) END, 0) AS table_position,
           coalesce(CASE WHEN regexp_matches(json_extract_string(body, '$[' || i || '].overall_league_PTS'), '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(body, '$[' || i || '].overall_league_PTS')) AS DOUBLE)) AS INTEGER) END, 0) AS points,
           coalesce(CASE WHEN regexp_matches(json_extract_string(body, '$[' || i || '].overall_league_payed'), '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(body, '$[' || i || '].overall_league_payed')) AS DOUBLE)) AS INTEGER) END, 0) AS games_played,
           coalesce(CASE WHEN regexp_matches(json_extract_string(body, '$[' || i || '].overall_league_W'), '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(body, '$[' || i || '].overall_league_W')) AS DOUBLE)) AS INTEGER) END, 0) AS wins,
           coalesce(CASE WHEN regexp_matches(json_extract_string(body, '$[' || i || '].overall_league_D'), '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(body, '$[' || i || '].overall_league_D')) AS DOUBLE)) AS INTEGER) END, 0) AS draws,
           coalesce(CASE WHEN regexp_matches(json_extract_string(body, '$[' || i || '].overall_league_L'), '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(body, '$[' || i || '].overall_league_L')) AS DOUBLE)) AS INTEGER) END, 0) AS losses,
           coalesce(CASE WHEN regexp_matches(json_extract_string(body, '$[' || i || '].overall_league_GF'), '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(body, '$[' || i || '].overall_league_GF')) AS DOUBLE)) AS INTEGER) END, 0) AS goals_for,
           coalesce(CASE WHEN regexp_matches(json_extract_string(body, '$[' || i || '].overall_league_GA'), '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(body, '$[' || i || '].overall_league_GA')) AS DOUBLE)) AS INTEGER) END, 0) AS goals_against
    FROM good, range(CAST(json_array_length(body) AS BIGINT)) AS t(i)
    WHERE source = 'football_b' AND endpoint = 'standings' AND json_type(body) = 'ARRAY'
)
SELECT * FROM standings_b
