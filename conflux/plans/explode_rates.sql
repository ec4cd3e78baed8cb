-- Rates of the latest usable reply per (base, requested date), limited to the requested symbols.
WITH rate_replies AS (
    SELECT base_currency, request_date, symbols, json_extract(body, '$.rates') AS r
    FROM api_replies
    WHERE source = 'fx_rates' AND http_status = 200 AND json_valid(body) AND json_type(body, '$.rates') = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY base_currency, request_date ORDER BY requested_at DESC, reply_id DESC) = 1
)
SELECT base_currency, request_date AS rate_date, u.k AS currency,
       TRY_CAST(json_extract_string(r, '$."' || u.k || '"') AS DOUBLE) AS exchange_rate
FROM rate_replies, unnest(json_keys(r)) AS u(k)
WHERE symbols IS NULL OR list_contains(symbols, u.k)
