-- Earliest copy per event (ties by the other columns, nulls first) with the
-- trimmed country of the member's earliest signup (then smallest country).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, user_id NULLS FIRST, session_id NULLS FIRST,
        event_type NULLS FIRST, page_url NULLS FIRST, link_url NULLS FIRST, device NULLS FIRST, country NULLS FIRST,
        props NULLS FIRST, event_time NULLS FIRST) AS rn
    FROM web_events
),
countries AS (
    SELECT user_id,
           regexp_replace(country, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS c,
           signup_date
    FROM members WHERE country IS NOT NULL
),
member_country AS (
    SELECT user_id, c AS member_country FROM countries
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY signup_date NULLS LAST, c) = 1
)
SELECT r.event_id, r.user_id, r.session_id, r.event_type, r.page_url, r.link_url, r.device, r.country, r.props,
       r.event_time, r.received_at, m.member_country
FROM ranked r LEFT JOIN member_country m ON m.user_id = r.user_id
WHERE r.rn = 1
