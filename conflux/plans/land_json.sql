-- Landed provider replies read back: the replies themselves.
SELECT reply_id, run_id, source, endpoint, league_id, season, ticker, request_date, base_currency,
       requested_at, attempt, http_status, latency_ms, error, body
FROM api_replies WHERE source IN ('sports_a', 'football_b')
