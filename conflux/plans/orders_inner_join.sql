-- Join form of the country and date filter: one row per matching member row.
SELECT o.order_id, o.user_id, o.order_date, o.total_amount
FROM member_orders o
JOIN members u ON u.user_id = o.user_id
WHERE u.country = 'United States' AND o.order_date > DATE '2023-01-01'
