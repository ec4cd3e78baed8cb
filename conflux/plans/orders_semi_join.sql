-- Orders of United States members placed after 2023-01-01, newest first.
SELECT order_id, user_id, order_date, total_amount
FROM member_orders
WHERE user_id IN (SELECT user_id FROM members WHERE country = 'United States')
  AND order_date > DATE '2023-01-01'
ORDER BY order_date DESC, order_id ASC
