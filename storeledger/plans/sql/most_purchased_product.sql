-- The product name with the most units over distinct lines; ties to the smaller name.
WITH d AS (SELECT DISTINCT * FROM order_details)
SELECT p.product_name, CAST(sum(d.quantity) AS BIGINT) AS total_quantity
FROM d JOIN products p ON d.product_id = p.product_id
GROUP BY p.product_name
ORDER BY total_quantity DESC NULLS LAST, p.product_name
LIMIT 1
