-- Per UTC day of event time: rows, rows over 10 minutes late, largest lag, redelivered copies.
WITH rows AS (
    SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
           CAST(trunc((epoch_us(received_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS lag,
           received_at > min(received_at) OVER (PARTITION BY event_id) AS redelivered
    FROM web_events
)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE lag > 600) AS late_rows, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE redelivered) AS redelivered
FROM rows GROUP BY day
