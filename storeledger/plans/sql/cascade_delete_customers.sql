-- Rows removed by deleting requested customers, their orders and those orders' lines.
WITH t AS (SELECT DISTINCT customer_id FROM removals WHERE customer_id IS NOT NULL),
gone_orders AS (SELECT * FROM purchase_orders WHERE customer_id IN (SELECT customer_id FROM t))
SELECT 'customers' AS table_name, customer_id AS row_key, count(*) AS rows
FROM customers WHERE customer_id IN (SELECT customer_id FROM t) GROUP BY customer_id
UNION ALL
SELECT 'purchase_orders', order_id, count(*) FROM gone_orders GROUP BY order_id
UNION ALL
SELECT 'order_details', order_detail_id, count(*) FROM order_details
WHERE order_id IN (SELECT order_id FROM gone_orders) GROUP BY order_detail_id
