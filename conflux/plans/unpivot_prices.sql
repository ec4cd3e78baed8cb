-- Long prices: one row per quote and price key present in its reply.
WITH quote_replies AS (
    SELECT reply_id, ticker, request_date, requested_at, body, json_keys(body) AS ks
    FROM api_replies
    WHERE source = 'quotes' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
quotes AS (
    SELECT * FROM quote_replies
    WHERE list_contains(ks, 'open') AND list_contains(ks, 'close')
    QUALIFY row_number() OVER (PARTITION BY ticker, request_date ORDER BY requested_at DESC, reply_id DESC) = 1
)
SELECT json_extract_string(body, '$.symbol') AS ticker,
       TRY_CAST(json_extract_string(body, '$.from') AS DATE) AS date,
       t.price_type,
       TRY_CAST(json_extract_string(body, '$.' || t.k) AS DOUBLE) AS price
FROM quotes,
     (VALUES ('open', 'open'), ('high', 'high'), ('low', 'low'), ('close', 'close'),
             ('after_hours', 'afterHours'), ('pre_market', 'preMarket')) AS t(price_type, k)
WHERE list_contains(ks, t.k)
