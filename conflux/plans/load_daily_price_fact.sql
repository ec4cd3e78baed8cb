-- Wide daily price fact with prices rounded half away from zero to cents.
WITH quote_replies AS (
    SELECT reply_id, ticker, request_date, requested_at, body, json_keys(body) AS ks
    FROM api_replies
    WHERE source = 'quotes' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
quotes AS (
    SELECT * FROM quote_replies
    WHERE list_contains(ks, 'open') AND list_contains(ks, 'close')
    QUALIFY row_number() OVER (PARTITION BY ticker, request_date ORDER BY requested_at DESC, reply_id DESC) = 1
),
parsed AS (
    SELECT reply_id, requested_at, ks,
           json_extract_string(body, '$.symbol') AS ticker,
           TRY_CAST(json_extract_string(body, '$.from') AS DATE) AS date,
           json_extract_string(body, '$.status') AS status,
           TRY_CAST(json_extract_string(body, '$.open') AS DOUBLE) AS open,
           TRY_CAST(json_extract_string(body, '$.high') AS DOUBLE) AS high,
           TRY_CAST(json_extract_string(body, '$.low') AS DOUBLE) AS low,
           TRY_CAST(json_extract_string(body, '$.close') AS DOUBLE) AS close,
           TRY_CAST(json_extract_string(body, '$.afterHours') AS DOUBLE) AS after_hours,
           TRY_CAST(json_extract_string(body, '$.preMarket') AS DOUBLE) AS pre_market,
           TRY_CAST(json_extract_string(body, '$.volume') AS BIGINT) AS volume
    FROM quotes
)
SELECT date, status, ticker AS symbol,
       CAST(open AS DECIMAL(10,2)) AS open_price, CAST(close AS DECIMAL(10,2)) AS close_price,
       CAST(high AS DECIMAL(10,2)) AS high_price, CAST(low AS DECIMAL(10,2)) AS low_price,
       CAST(after_hours AS DECIMAL(10,2)) AS after_hours_price, CAST(pre_market AS DECIMAL(10,2)) AS pre_market_price, volume
FROM parsed
QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY requested_at DESC, reply_id DESC) = 1
