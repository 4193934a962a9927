-- Rows removed by all removal requests at once; a row reached twice counts once.
WITH tc AS (SELECT DISTINCT customer_id FROM removals WHERE customer_id IS NOT NULL),
tor AS (SELECT DISTINCT order_id FROM removals WHERE order_id IS NOT NULL),
tp AS (SELECT DISTINCT product_id FROM removals WHERE product_id IS NOT NULL),
gone_orders AS (
  SELECT * FROM purchase_orders
  WHERE customer_id IN (SELECT customer_id FROM tc) OR order_id IN (SELECT order_id FROM tor)),
gone_order_ids AS (SELECT order_id FROM gone_orders UNION SELECT order_id FROM tor)
SELECT 'customers' AS table_name, customer_id AS row_key, count(*) AS rows
FROM customers WHERE customer_id IN (SELECT customer_id FROM tc) GROUP BY customer_id
UNION ALL
SELECT 'products', product_id, count(*) FROM products WHERE product_id IN (SELECT product_id FROM tp) GROUP BY product_id
UNION ALL
SELECT 'purchase_orders', order_id, count(*) FROM gone_orders GROUP BY order_id
UNION ALL
SELECT 'order_details', order_detail_id, count(*) FROM order_details
WHERE order_id IN (SELECT order_id FROM gone_order_ids) OR product_id IN (SELECT product_id FROM tp)
GROUP BY order_detail_id
