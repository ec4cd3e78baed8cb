-- Calendar attributes of every quoted date (latest usable quote reply per requested ticker and day).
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
dates AS (SELECT DISTINCT TRY_CAST(json_extract_string(body, '$.from') AS DATE) AS date FROM quotes)
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_id, date,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, dayofweek(date) IN (0, 6) AS is_weekend
FROM dates WHERE date IS NOT NULL
