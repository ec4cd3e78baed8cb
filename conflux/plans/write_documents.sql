-- One outreach document per company slug: the latest usable tailoring reply.
WITH raw AS (
    SELECT reply_id, subject_id, requested_at,
           regexp_replace(json_extract_string(body, '$.candidates[0].content.parts[0].text'), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS r
    FROM model_replies WHERE task = 'tailor' AND http_status = 200 AND json_valid(body)
),
inner_text AS (SELECT *, CASE WHEN regexp_matches(r, '(?s)^```(?:json)?[ \t]*\r?\n(.*?)\r?\n?```$') THEN regexp_extract(r, '(?s)^```(?:json)?[ \t]*\r?\n(.*?)\r?\n?```$', 1) ELSE r END AS j FROM raw),
objects AS (SELECT * FROM inner_text WHERE CASE WHEN coalesce(json_valid(j), false) THEN json_type(j) = 'OBJECT' ELSE false END),
docs AS (
    SELECT reply_id, requested_at,
           CASE WHEN json_type(j, '$.company_name') = 'VARCHAR' THEN json_extract_string(j, '$.company_name') END AS company_name,
           CASE WHEN json_type(j, '$.outreach_message') = 'VARCHAR' THEN json_extract_string(j, '$.outreach_message') END AS outreach_message,
           CASE WHEN json_type(j, '$.tailored_summary') = 'VARCHAR' THEN json_extract_string(j, '$.tailored_summary') END AS tailored_summary
    FROM objects
)
SELECT regexp_replace(lower(company_name), '[^\p{L}\p{Nd}]', '_', 'g') AS slug, reply_id, company_name, outreach_message, tailored_summary
FROM docs WHERE company_name IS NOT NULL AND outreach_message IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY slug ORDER BY requested_at DESC, reply_id DESC) = 1
