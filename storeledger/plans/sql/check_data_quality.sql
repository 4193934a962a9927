-- Every violation of every rule, once.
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
UNION
SELECT DISTINCT 'products' AS table_name, 'non_negative:price' AS rule, product_id AS row_key FROM products WHERE price < 0
UNION
SELECT DISTINCT 'products' AS table_name, 'non_negative:stock' AS rule, product_id AS row_key FROM products WHERE stock < 0
UNION
SELECT DISTINCT 'purchase_orders' AS table_name, 'non_negative:total_amount' AS rule, order_id AS row_key FROM purchase_orders WHERE total_amount < 0
UNION
SELECT DISTINCT 'order_details' AS table_name, 'non_negative:quantity' AS rule, order_detail_id AS row_key FROM order_details WHERE quantity < 0
UNION
SELECT DISTINCT 'order_details' AS table_name, 'non_negative:subtotal' AS rule, order_detail_id AS row_key FROM order_details WHERE subtotal < 0
UNION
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
UNION
SELECT DISTINCT 'customers' AS table_name, 'primary_key' AS rule, customer_id AS row_key FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'products' AS table_name, 'primary_key' AS rule, product_id AS row_key FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'purchase_orders' AS table_name, 'primary_key' AS rule, order_id AS row_key FROM purchase_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'order_details' AS table_name, 'primary_key' AS rule, order_detail_id AS row_key FROM order_details WHERE order_detail_id IS NOT NULL GROUP BY order_detail_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'customers' AS table_name, 'email_pattern' AS rule, customer_id AS row_key FROM customers WHERE email IS NOT NULL AND NOT regexp_matches(email, '@.*[.]', 's')
UNION
SELECT DISTINCT 'customers' AS table_name, 'unique_email' AS rule, c.customer_id AS row_key FROM customers c WHERE EXISTS (SELECT 1 FROM customers x WHERE x.email = c.email AND x.customer_id <> c.customer_id)
UNION
SELECT DISTINCT 'purchase_orders' AS table_name, 'foreign_key:customer_id' AS rule, o.order_id AS row_key FROM purchase_orders o WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION
SELECT DISTINCT 'order_details' AS table_name, 'foreign_key:order_id' AS rule, d.order_detail_id AS row_key FROM order_details d WHERE d.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_id = d.order_id)
UNION
SELECT DISTINCT 'order_details' AS table_name, 'foreign_key:product_id' AS rule, d.order_detail_id AS row_key FROM order_details d WHERE d.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id)
