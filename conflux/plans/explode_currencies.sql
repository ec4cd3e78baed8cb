-- Currency dimension from the latest catalogue reply that is a JSON object.
WITH latest AS (
    SELECT body FROM api_replies
    WHERE source = 'fx_catalog' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    ORDER BY requested_at DESC, reply_id DESC LIMIT 1
)
SELECT k AS currency_code, json_extract_string(body, '$."' || k || '"') AS currency_name
FROM latest, unnest(json_keys(body)) AS u(k)
