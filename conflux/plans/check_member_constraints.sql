-- Violation counts of the member and order rules.
WITH per_user AS (
    SELECT user_id, count(*) AS n,
           count(DISTINCT (user_id, name, email, country, signup_date)) AS variants
    FROM members GROUP BY user_id
),
cleaned AS (
    SELECT lower(regexp_replace(email, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS e,
           email, country
    FROM members
)
SELECT 'duplicate_user' AS rule, coalesce(sum(CASE WHEN n > 1 THEN n ELSE 0 END), 0)::BIGINT AS violations FROM per_user
UNION ALL SELECT 'conflicting_user', count(*) FILTER (WHERE variants > 1) FROM per_user
UNION ALL SELECT 'null_email', count(*) FILTER (WHERE email IS NULL) FROM cleaned
UNION ALL SELECT 'bad_email', count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_matches(e, '^[^@\s]+@[^@\s]+\.[^@\s]+$')) FROM cleaned
UNION ALL SELECT 'null_country', count(*) FILTER (WHERE country IS NULL) FROM cleaned
UNION ALL SELECT 'orphan_order', count(*) FROM member_orders o WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.user_id = o.user_id)
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM member_orders
UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE total_amount < 0) FROM member_orders
