-- The state with chosen scores written in, stamped with the latest reply time.
WITH raw AS (
    SELECT reply_id, subject_id, model, requested_at, http_status,
           regexp_replace(json_extract_string(body, '$.candidates[0].content.parts[0].text'), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS r
    FROM model_replies WHERE task = 'score' AND json_valid(body)
    UNION ALL
    SELECT reply_id, subject_id, model, requested_at, http_status, NULL FROM model_replies
    WHERE task = 'score' AND (body IS NULL OR NOT json_valid(body))
),
inner_text AS (
    SELECT *, CASE WHEN regexp_matches(r, '(?s)^```(?:json)?[ \t]*\r?\n(.*?)\r?\n?```$') THEN regexp_extract(r, '(?s)^```(?:json)?[ \t]*\r?\n(.*?)\r?\n?```$', 1) ELSE r END AS inner_json FROM raw
),
typed AS (
    SELECT *, CASE WHEN coalesce(json_valid(inner_json), false) THEN json_type(inner_json) = 'OBJECT' ELSE false END AS is_object FROM inner_text
),
checked AS (
    SELECT *, coalesce(http_status = 200, false) AND is_object
              AND coalesce(CASE WHEN is_object THEN json_type(inner_json, '$.match_score') IN ('BIGINT', 'UBIGINT')
                                                   AND TRY_CAST(json_extract_string(inner_json, '$.match_score') AS BIGINT) BETWEEN 1 AND 10 END, false) AS valid
    FROM typed
),
parsed AS (
    SELECT reply_id, subject_id, model, requested_at, valid,
           CASE WHEN valid THEN CAST(json_extract_string(inner_json, '$.match_score') AS INTEGER) END AS match_score,
           CASE WHEN valid THEN
               CASE WHEN json_type(inner_json, '$.key_technologies') = 'ARRAY'
                         AND coalesce(NOT list_bool_or(list_transform(CAST(json_extract(inner_json, '$.key_technologies') AS JSON[]),
                                                                      lambda x: json_type(x) NOT IN ('VARCHAR', 'NULL'))), true)
                    THEN CAST(json_extract(inner_json, '$.key_technologies') AS VARCHAR[]) ELSE CAST([] AS VARCHAR[]) END END AS key_technologies,
           CASE WHEN valid THEN CASE WHEN json_type(inner_json, '$.fit_reasons') = 'VARCHAR' THEN json_extract_string(inner_json, '$.fit_reasons') ELSE '' END END AS fit_reasons,
           CASE WHEN valid THEN CASE WHEN json_type(inner_json, '$.action_item') = 'VARCHAR' THEN json_extract_string(inner_json, '$.action_item') ELSE '' END END AS action_item
    FROM checked
),
queue AS (SELECT job_id FROM posting_state WHERE status = 'scraped' AND length(description) > 0),
chosen AS (
    SELECT p.subject_id AS job_id, p.reply_id, p.match_score, p.key_technologies, p.fit_reasons, p.action_item
    FROM parsed p JOIN queue q ON q.job_id = p.subject_id
    WHERE p.valid
    QUALIFY row_number() OVER (PARTITION BY p.subject_id ORDER BY p.requested_at DESC, p.reply_id DESC) = 1
),
t AS (SELECT max(requested_at) AS run_ts FROM model_replies)
SELECT s.job_id, s.title, s.company, s.link, s.description,
       CASE WHEN c.job_id IS NOT NULL THEN c.match_score ELSE s.match_score END AS match_score,
       CASE WHEN c.job_id IS NOT NULL THEN CAST(to_json(c.key_technologies) AS VARCHAR) ELSE s.key_technologies END AS key_technologies,
       CASE WHEN c.job_id IS NOT NULL THEN c.fit_reasons ELSE s.fit_reasons END AS fit_reasons,
       CASE WHEN c.job_id IS NOT NULL THEN c.action_item ELSE s.action_item END AS action_item,
       CASE WHEN c.job_id IS NOT NULL THEN 'scored' ELSE s.status END AS status,
       s.created_at,
       CASE WHEN c.job_id IS NOT NULL THEN t.run_ts ELSE s.updated_at END AS updated_at
FROM posting_state s LEFT JOIN chosen c ON c.job_id = s.job_id CROSS JOIN t
