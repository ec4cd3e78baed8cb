-- One outcome per logical request (nulls equal nulls): attempts, final attempt's status and error,
-- summed latency and first request time.
WITH outcomes AS (
    SELECT run_id, source, endpoint, league_id, season, ticker, request_date, base_currency,
           count(*) AS attempts,
           arg_max({'status': http_status, 'error': error}, (requested_at, reply_id)) AS final,
           coalesce(sum(latency_ms), 0)::BIGINT AS total_latency_ms,
           min(requested_at) AS first_requested_at
    FROM api_replies
    GROUP BY ALL
)
SELECT run_id, source, endpoint, league_id, season, ticker, request_date, base_currency, attempts,
       final.status AS final_status, coalesce(final.status = 200, false) AS succeeded, final.error AS last_error,
       total_latency_ms, first_requested_at
FROM outcomes
