-- Rows removed by deleting requested orders and every line with those order ids.
WITH t AS (SELECT DISTINCT order_id FROM removals WHERE order_id IS NOT NULL)
SELECT 'purchase_orders' AS table_name, order_id AS row_key, count(*) AS rows
FROM purchase_orders WHERE order_id IN (SELECT order_id FROM t) GROUP BY order_id
UNION ALL
SELECT 'order_details', order_detail_id, count(*) FROM order_details
WHERE order_id IN (SELECT order_id FROM t) GROUP BY order_detail_id
