-- Each ticker's currency: latest ticker reply with a non-empty string currency name, trimmed and upper-cased.
SELECT ticker,
       upper(regexp_replace(json_extract_string(body, '$.results.currency_name'), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS ticker_currency
FROM api_replies
WHERE source = 'tickers' AND http_status = 200 AND json_valid(body)
  AND json_type(body, '$.results.currency_name') = 'VARCHAR'
  AND length(json_extract_string(body, '$.results.currency_name')) > 0
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY requested_at DESC, reply_id DESC) = 1
