-- Ids on two or more rows of their table.
SELECT DISTINCT 'customers' AS table_name, 'primary_key' AS rule, customer_id AS row_key FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'products' AS table_name, 'primary_key' AS rule, product_id AS row_key FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'purchase_orders' AS table_name, 'primary_key' AS rule, order_id AS row_key FROM purchase_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'order_details' AS table_name, 'primary_key' AS rule, order_detail_id AS row_key FROM order_details WHERE order_detail_id IS NOT NULL GROUP BY order_detail_id HAVING count(*) > 1
