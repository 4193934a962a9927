-- Rows removed by deleting requested products and every line of them.
WITH t AS (SELECT DISTINCT product_id FROM removals WHERE product_id IS NOT NULL)
SELECT 'products' AS table_name, product_id AS row_key, count(*) AS rows
FROM products WHERE product_id IN (SELECT product_id FROM t) GROUP BY product_id
UNION ALL
SELECT 'order_details', order_detail_id, count(*) FROM order_details
WHERE product_id IN (SELECT product_id FROM t) GROUP BY order_detail_id
