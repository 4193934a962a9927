-- Rows removed by deleting orders dated before 2021-01-01 and their lines.
WITH gone AS (SELECT * FROM purchase_orders WHERE order_date < DATE '2021-01-01')
SELECT 'purchase_orders' AS table_name, order_id AS row_key, count(*) AS rows FROM gone GROUP BY order_id
UNION ALL
SELECT 'order_details', order_detail_id, count(*) FROM order_details
WHERE order_id IN (SELECT order_id FROM gone) GROUP BY order_detail_id
