-- The run log after appending every run once: the run metrics.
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
),
team_rows AS (SELECT * FROM teams_a UNION ALL SELECT * FROM teams_b),
keyed_teams AS (
    SELECT r.*, CASE WHEN r.team_name IS NULL OR c.cleaned = '' THEN '' ELSE coalesce(a.canonical, c.cleaned) END AS name_key
    FROM team_rows r
    CROSS JOIN LATERAL (SELECT lower(regexp_replace(r.team_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS cleaned) c
    LEFT JOIN team_aliases a ON a.alias = c.cleaned
),
standing_rows AS (SELECT * FROM standings_a UNION ALL SELECT * FROM standings_b),
keyed_standings AS (
    SELECT r.*, CASE WHEN r.team_name IS NULL OR c.cleaned = '' THEN '' ELSE coalesce(a.canonical, c.cleaned) END AS name_key
    FROM standing_rows r
    CROSS JOIN LATERAL (SELECT lower(regexp_replace(r.team_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS cleaned) c
    LEFT JOIN team_aliases a ON a.alias = c.cleaned
),
chosen AS (
    SELECT reply_id, source AS provider, run_id, league_id, season, endpoint, item_count FROM good
    QUALIFY row_number() OVER (PARTITION BY run_id, source, league_id, season, endpoint ORDER BY requested_at DESC, reply_id DESC) = 1
),
s AS (
    SELECT c.provider, k.* FROM keyed_standings k JOIN chosen c ON c.reply_id = k.reply_id AND c.endpoint = 'standings'
    QUALIFY row_number() OVER (PARTITION BY k.reply_id, k.name_key ORDER BY k.pos) = 1
),
tm AS (
    SELECT c.provider, k.* FROM keyed_teams k JOIN chosen c ON c.reply_id = k.reply_id AND c.endpoint = 'teams'
    QUALIFY row_number() OVER (PARTITION BY k.reply_id, k.name_key ORDER BY k.pos) = 1
),
run_ts AS (SELECT max(requested_at) AS ts FROM flagged),
conformed AS (
    SELECT s.provider, s.run_id, s.league_id,
           coalesce(tm.team_id, 'Unknown') AS team_id,
           array_to_string(list_transform(range(length(s.name_key)), lambda i:
               CASE WHEN regexp_matches(s.name_key[i + 1], '\p{L}')
                         AND (i = 0 OR NOT regexp_matches(s.name_key[i], '\p{L}'))
                    THEN upper(s.name_key[i + 1]) ELSE lower(s.name_key[i + 1]) END), '') AS team_name,
           tm.founded_year,
           coalesce(tm.stadium_name, 'Unknown') AS stadium_name,
           coalesce(tm.city, 'Unknown') AS city,
           s.season, s.table_position, s.points, s.games_played, s.wins, s.draws, s.losses, s.goals_for, s.goals_against,
           run_ts.ts AS ingested_at
    FROM s
    LEFT JOIN tm ON tm.run_id = s.run_id AND tm.provider = s.provider AND tm.league_id IS NOT DISTINCT FROM s.league_id
                AND tm.season IS NOT DISTINCT FROM s.season AND tm.name_key = s.name_key
    CROSS JOIN run_ts
),
outcomes AS (
    SELECT run_id, source, arg_max({'status': http_status}, (requested_at, reply_id)).status = 200 AS succeeded
    FROM flagged GROUP BY run_id, source, endpoint, league_id, season
),
per_run AS (
    SELECT run_id, min(requested_at) AS timestamp,
           CAST(floor((max(epoch_us(requested_at) + latency_ms * 1000) - min(epoch_us(requested_at))) / 1000) AS BIGINT) AS processing_time_ms,
           coalesce(sum(latency_ms) FILTER (WHERE source = 'sports_a'), 0)::BIGINT AS sports_latency_ms,
           coalesce(sum(latency_ms) FILTER (WHERE source = 'football_b'), 0)::BIGINT AS football_latency_ms
    FROM flagged GROUP BY run_id
),
calls AS (
    SELECT run_id, CAST(count(*) FILTER (WHERE coalesce(succeeded, false)) AS INTEGER) AS api_call_count,
           0.5 * count(DISTINCT source) FILTER (WHERE NOT coalesce(succeeded, false)) AS error_rate
    FROM outcomes GROUP BY run_id
),
raw AS (
    SELECT run_id, coalesce(sum(item_count) FILTER (WHERE provider = 'sports_a'), 0)::BIGINT AS raw_teams_count_sports,
           coalesce(sum(item_count) FILTER (WHERE provider = 'football_b'), 0)::BIGINT AS raw_teams_count_football
    FROM chosen WHERE endpoint = 'teams' GROUP BY run_id
),
exported AS (
    SELECT run_id, count(*) FILTER (WHERE provider = 'sports_a') AS exported_count_sports,
           count(*) FILTER (WHERE provider = 'football_b') AS exported_count_football
    FROM conformed GROUP BY run_id
),
metrics AS (
    SELECT p.run_id, p.timestamp, p.processing_time_ms, coalesce(c.api_call_count, 0) AS api_call_count,
           CAST(coalesce(c.error_rate, 0) AS DOUBLE) AS error_rate, p.sports_latency_ms, p.football_latency_ms,
           coalesce(r.raw_teams_count_sports, 0) AS raw_teams_count_sports, coalesce(r.raw_teams_count_football, 0) AS raw_teams_count_football,
           coalesce(e.exported_count_sports, 0) AS exported_count_sports, coalesce(e.exported_count_football, 0) AS exported_count_football,
           CASE WHEN coalesce(c.error_rate, 0) = 0 THEN 'SUCCESS' ELSE 'PARTIAL_WARNING' END AS execution_status
    FROM per_run p LEFT JOIN calls c USING (run_id) LEFT JOIN raw r USING (run_id) LEFT JOIN exported e USING (run_id)
)
SELECT * FROM metrics
