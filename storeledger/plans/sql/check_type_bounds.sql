-- Text values longer than their declared length.
SELECT DISTINCT 'customers' AS table_name, 'too_long:customer_name' AS rule, customer_id AS row_key FROM customers WHERE length(customer_name) > 100
UNION
SELECT DISTINCT 'customers' AS table_name, 'too_long:phone' AS rule, customer_id AS row_key FROM customers WHERE length(phone) > 15
UNION
SELECT DISTINCT 'customers' AS table_name, 'too_long:email' AS rule, customer_id AS row_key FROM customers WHERE length(email) > 100
UNION
SELECT DISTINCT 'customers' AS table_name, 'too_long:customer_address' AS rule, customer_id AS row_key FROM customers WHERE length(customer_address) > 150
UNION
SELECT DISTINCT 'products' AS table_name, 'too_long:product_name' AS rule, product_id AS row_key FROM products WHERE length(product_name) > 100
UNION
SELECT DISTINCT 'products' AS table_name, 'too_long:category' AS rule, product_id AS row_key FROM products WHERE length(category) > 100
UNION
SELECT DISTINCT 'purchase_orders' AS table_name, 'too_long:shipping_address' AS rule, order_id AS row_key FROM purchase_orders WHERE length(shipping_address) > 150
