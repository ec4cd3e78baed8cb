-- Hourly page views, link clicks and distinct users per page over one copy of each event.
WITH events AS (
    SELECT * FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, page_url,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'link_click') AS link_clicks,
       count(DISTINCT user_id) AS users
FROM events
WHERE event_type IN ('page_view', 'link_click')
GROUP BY 1, 2
