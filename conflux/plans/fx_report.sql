-- Converted-price report: the latest usable quote per (ticker, requested day),
-- melted to the price keys its reply carried, joined to the ticker's currency
-- and to the rates requested for that day and base currency.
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
long_prices AS (
    SELECT json_extract_string(body, '$.symbol') AS ticker,
           TRY_CAST(json_extract_string(body, '$.from') AS DATE) AS date,
           t.price_type,
           TRY_CAST(json_extract_string(body, '$.' || t.k) AS DOUBLE) AS price
    FROM quotes,
         (VALUES ('open', 'open'), ('high', 'high'), ('low', 'low'), ('close', 'close'),
                 ('after_hours', 'afterHours'), ('pre_market', 'preMarket')) AS t(price_type, k)
    WHERE list_contains(ks, t.k)
),
ticker_currency AS (
    SELECT ticker,
           upper(regexp_replace(json_extract_string(body, '$.results.currency_name'), '^\s+|\s+$', '', 'g')) AS ticker_currency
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
       p.price * r.exchange_rate AS currency_price
FROM long_prices p
JOIN ticker_currency c ON c.ticker = p.ticker
JOIN rates r ON r.rate_date = p.date AND r.base_currency = c.ticker_currency
