-- The (customer name, product name) rollup with all levels kept; level 2 always exists.
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
d AS (SELECT DISTINCT * FROM order_details),
names AS (SELECT customer_id, min(customer_name) AS customer_name FROM customers GROUP BY customer_id),
j AS (
  SELECT n.customer_name, p.product_name, d.quantity, d.subtotal, o.total_amount
  FROM d JOIN o ON d.order_id = o.order_id
  JOIN names n ON o.customer_id = n.customer_id
  JOIN products p ON d.product_id = p.product_id)
SELECT CAST(grouping(customer_name) + grouping(product_name) AS INTEGER) AS level,
       customer_name, product_name,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(subtotal) AS DECIMAL(20,2)) AS subtotal,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS grand_total
FROM j
GROUP BY ROLLUP (customer_name, product_name)
