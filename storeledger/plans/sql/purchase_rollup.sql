-- Leaf rows of the (customer name, product name) rollup over distinct joined lines.
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
d AS (SELECT DISTINCT * FROM order_details),
names AS (SELECT customer_id, min(customer_name) AS customer_name FROM customers GROUP BY customer_id)
SELECT n.customer_name, p.product_name,
       CAST(sum(d.quantity) AS BIGINT) AS quantity,
       CAST(sum(d.subtotal) AS DECIMAL(20,2)) AS subtotal,
       CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS grand_total
FROM d JOIN o ON d.order_id = o.order_id
JOIN names n ON o.customer_id = n.customer_id
JOIN products p ON d.product_id = p.product_id
WHERE n.customer_name IS NOT NULL AND p.product_name IS NOT NULL
GROUP BY n.customer_name, p.product_name
