-- Every raw team name of the four flattened reply kinds, with its alias-mapped join key.
WITH flagged AS (
    SELECT source, endpoint, body,
           CASE WHEN http_status IS DISTINCT FROM 200 OR body IS NULL OR NOT json_valid(body) THEN true
                WHEN source = 'sports_a' THEN json_type(body) <> 'OBJECT'
                     OR coalesce(CAST(json_extract(body, '$.errors') AS VARCHAR) NOT IN ('null', '[]', '{}', '""'), false)
                ELSE (json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'error'))
                     OR json_type(body) NOT IN ('OBJECT', 'ARRAY') END AS has_error
    FROM api_replies WHERE source IN ('sports_a', 'football_b')
),
good AS (SELECT * FROM flagged WHERE NOT has_error),
names AS (
    SELECT json_extract_string(body, '$.response[' || i || '].team.name') AS raw_name
    FROM good, range(CAST(coalesce(json_array_length(body, '$.response'), 0) AS BIGINT)) AS t(i)
    WHERE source = 'sports_a' AND endpoint = 'teams'
    UNION ALL
    SELECT json_extract_string(body, '$.response[0].league.standings[0][' || i || '].team.name')
    FROM good, range(CAST(coalesce(json_array_length(body, '$.response[0].league.standings[0]'), 0) AS BIGINT)) AS t(i)
    WHERE source = 'sports_a' AND endpoint = 'standings'
    UNION ALL
    SELECT json_extract_string(body, '$[' || i || '].team_name')
    FROM good, range(CAST(json_array_length(body) AS BIGINT)) AS t(i)
    WHERE source = 'football_b' AND endpoint IN ('teams', 'standings') AND json_type(body) = 'ARRAY'
),
cleaned AS (
    SELECT raw_name,
           lower(regexp_replace(raw_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS c
    FROM (SELECT DISTINCT raw_name FROM names)
)
SELECT raw_name, CASE WHEN raw_name IS NULL OR c = '' THEN '' ELSE coalesce(a.canonical, c) END AS name_key
FROM cleaned LEFT JOIN team_aliases a ON a.alias = cleaned.c
