-- Distinct events and distinct visitors (user id, else session id) per UTC day and page.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, page_url,
       count(DISTINCT event_id) AS events,
       count(DISTINCT CASE WHEN user_id IS NOT NULL THEN 'u:' || CAST(user_id AS VARCHAR) ELSE 's:' || session_id END) AS visitors
FROM web_events
GROUP BY 1, 2
