-- Each distinct order with the previous and next order amounts of the same customer.
WITH o AS (SELECT DISTINCT * FROM purchase_orders)
SELECT order_id, customer_id, total_amount,
       lag(total_amount) OVER w AS previous_order_amount,
       lead(total_amount) OVER w AS next_order_amount
FROM o
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST, order_id)
