-- Rows with a negative money or count value.
SELECT DISTINCT 'products' AS table_name, 'non_negative:price' AS rule, product_id AS row_key FROM products WHERE price < 0
UNION
SELECT DISTINCT 'products' AS table_name, 'non_negative:stock' AS rule, product_id AS row_key FROM products WHERE stock < 0
UNION
SELECT DISTINCT 'purchase_orders' AS table_name, 'non_negative:total_amount' AS rule, order_id AS row_key FROM purchase_orders WHERE total_amount < 0
UNION
SELECT DISTINCT 'order_details' AS table_name, 'non_negative:quantity' AS rule, order_detail_id AS row_key FROM order_details WHERE quantity < 0
UNION
SELECT DISTINCT 'order_details' AS table_name, 'non_negative:subtotal' AS rule, order_detail_id AS row_key FROM order_details WHERE subtotal < 0
