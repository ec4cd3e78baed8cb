-- Every long price with its currency and rates; complete when price, currency and rate exist.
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
),
long_prices AS (
    SELECT p.ticker, p.date, t.price_type,
           CASE t.price_type WHEN 'open' THEN open WHEN 'high' THEN high WHEN 'low' THEN low WHEN 'close' THEN close
                WHEN 'after_hours' THEN after_hours ELSE pre_market END AS price
    FROM parsed p,
         (VALUES ('open', 'open'), ('high', 'high'), ('low', 'low'), ('close', 'close'),
                 ('after_hours', 'afterHours'), ('pre_market', 'preMarket')) AS t(price_type, k)
    WHERE list_contains(p.ks, t.k)
),
ticker_currency AS (
    SELECT ticker,
           upper(regexp_replace(json_extract_string(body, '$.results.currency_name'), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS ticker_currency
    FROM api_replies
    WHERE source = 'tickers' AND http_status = 200 AND json_valid(body)
      AND json_type(body, '$.results.currency_name') = 'VARCHAR'
      AND length(json_extract_string(body, '$.results.currency_name')) > 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY requested_at DESC, reply_id DESC) = 1
),
rate_replies AS (
    SELECT base_currency, request_date, symbols, json_extract(body, '$.rates') AS r
    FROM api_replies
    WHERE source = 'fx_rates' AND http_status = 200 AND json_valid(body) AND json_type(body, '$.rates') = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY base_currency, request_date ORDER BY requested_at DESC, reply_id DESC) = 1
),
rates AS (
    SELECT base_currency, request_date AS rate_date, u.k AS currency,
           TRY_CAST(json_extract_string(r, '$."' || u.k || '"') AS DOUBLE) AS exchange_rate
    FROM rate_replies, unnest(json_keys(r)) AS u(k)
    WHERE symbols IS NULL OR list_contains(symbols, u.k)
)
SELECT p.date, p.ticker, p.price_type, c.ticker_currency, p.price, r.currency, r.exchange_rate,
       p.price * r.exchange_rate AS currency_price,
       p.price IS NOT NULL AND c.ticker_currency IS NOT NULL AND r.exchange_rate IS NOT NULL AS complete
FROM long_prices p
LEFT JOIN ticker_currency c ON c.ticker = p.ticker
LEFT JOIN rates r ON r.rate_date = p.date AND r.base_currency = c.ticker_currency
