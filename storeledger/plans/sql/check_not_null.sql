-- Rows leaving a required column empty.
SELECT DISTINCT 'customers' AS table_name, 'not_null:customer_name' AS rule, customer_id AS row_key FROM customers WHERE customer_name IS NULL
UNION
SELECT DISTINCT 'customers' AS table_name, 'not_null:phone' AS rule, customer_id AS row_key FROM customers WHERE phone IS NULL
UNION
SELECT DISTINCT 'customers' AS table_name, 'not_null:email' AS rule, customer_id AS row_key FROM customers WHERE email IS NULL
UNION
SELECT DISTINCT 'products' AS table_name, 'not_null:product_name' AS rule, product_id AS row_key FROM products WHERE product_name IS NULL
UNION
SELECT DISTINCT 'products' AS table_name, 'not_null:category' AS rule, product_id AS row_key FROM products WHERE category IS NULL
UNION
SELECT DISTINCT 'products' AS table_name, 'not_null:price' AS rule, product_id AS row_key FROM products WHERE price IS NULL
UNION
SELECT DISTINCT 'products' AS table_name, 'not_null:stock' AS rule, product_id AS row_key FROM products WHERE stock IS NULL
UNION
SELECT DISTINCT 'purchase_orders' AS table_name, 'not_null:total_amount' AS rule, order_id AS row_key FROM purchase_orders WHERE total_amount IS NULL
UNION
SELECT DISTINCT 'purchase_orders' AS table_name, 'not_null:shipping_address' AS rule, order_id AS row_key FROM purchase_orders WHERE shipping_address IS NULL
UNION
SELECT DISTINCT 'order_details' AS table_name, 'not_null:quantity' AS rule, order_detail_id AS row_key FROM order_details WHERE quantity IS NULL
UNION
SELECT DISTINCT 'order_details' AS table_name, 'not_null:subtotal' AS rule, order_detail_id AS row_key FROM order_details WHERE subtotal IS NULL
