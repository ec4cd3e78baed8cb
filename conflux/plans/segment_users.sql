-- Per known user over one copy of each event: counts, active days, segment.
WITH events AS (
    SELECT * FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
stats AS (
    SELECT user_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
           count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS active_days,
           coalesce(bool_or(device = 'bot'), false) AS bot
    FROM events WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, events, purchases, active_days,
       CASE WHEN events >= 1000 OR bot THEN 'automated' WHEN purchases >= 1 THEN 'buyer'
            WHEN events >= 20 THEN 'engaged' ELSE 'casual' END AS segment
FROM stats
