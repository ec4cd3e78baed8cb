-- Patched corpora: README from the review, then safe patches, then base files not ignored.
WITH raw AS (
    SELECT reply_id, subject_id, requested_at,
           regexp_replace(json_extract_string(body, '$.candidates[0].content.parts[0].text'), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS r
    FROM model_replies WHERE task = 'review' AND http_status = 200 AND json_valid(body)
),
inner_text AS (SELECT *, CASE WHEN regexp_matches(r, '(?s)^```(?:json)?[ \t]*\r?\n(.*?)\r?\n?```$') THEN regexp_extract(r, '(?s)^```(?:json)?[ \t]*\r?\n(.*?)\r?\n?```$', 1) ELSE r END AS j FROM raw),
objects AS (SELECT * FROM inner_text WHERE CASE WHEN coalesce(json_valid(j), false) THEN json_type(j) = 'OBJECT' ELSE false END),
reviews AS (
    SELECT subject_id AS corpus_id, j FROM objects
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY requested_at DESC, reply_id DESC) = 1
),
readme AS (
    SELECT corpus_id, 'README.md' AS path, encode(coalesce(json_extract_string(j, '$.readme_content'), '')) AS content, 'readme' AS source, 0 AS priority
    FROM reviews
),
patch_maps AS (
    SELECT corpus_id, CAST(json_extract(j, '$.optimized_files') AS MAP(VARCHAR, VARCHAR)) AS m
    FROM reviews WHERE json_type(j, '$.optimized_files') = 'OBJECT'
),
patches AS (
    SELECT corpus_id, e.key AS path, encode(coalesce(e.value, '')) AS content, 'patch' AS source, 1 AS priority
    FROM patch_maps, unnest(map_entries(m)) AS t(e)
    WHERE NOT starts_with(e.key, '/') AND NOT regexp_matches(e.key, '(^|/)\.\.(/|$)')
),
base AS (
    SELECT f.corpus_id, f.path, f.content, 'base' AS source, 2 AS priority
    FROM corpus_files f WHERE f.corpus_id IN (SELECT corpus_id FROM reviews)
      AND NOT regexp_matches(f.path, '\.git$|\.git/|__pycache__|\.DS_Store|\.venv|venv|env|\.idea|\.vscode|\.egg-info')
),
candidates AS (SELECT * FROM readme UNION ALL SELECT * FROM patches UNION ALL SELECT * FROM base)
SELECT corpus_id, path, content, source FROM candidates
QUALIFY row_number() OVER (PARTITION BY corpus_id, path ORDER BY priority) = 1
