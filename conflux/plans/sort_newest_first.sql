-- Every order with its position by date descending, then order id.
SELECT row_number() OVER (ORDER BY order_date DESC, order_id ASC) AS rank,
       order_id, user_id, order_date, total_amount
FROM member_orders
ORDER BY rank
