-- Distinct order lines of customer 1 whose order and product exist.
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
d AS (SELECT DISTINCT * FROM order_details),
names AS (SELECT customer_id, min(customer_name) AS customer_name FROM customers GROUP BY customer_id)
SELECT d.order_detail_id, n.customer_name, p.product_name, o.order_date, d.quantity
FROM d JOIN o ON d.order_id = o.order_id
JOIN names n ON o.customer_id = n.customer_id
JOIN products p ON d.product_id = p.product_id
WHERE o.customer_id = 1
