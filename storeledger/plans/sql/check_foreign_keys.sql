-- Child rows whose non-null reference has no parent row.
SELECT DISTINCT 'purchase_orders' AS table_name, 'foreign_key:customer_id' AS rule, o.order_id AS row_key FROM purchase_orders o WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION
SELECT DISTINCT 'order_details' AS table_name, 'foreign_key:order_id' AS rule, d.order_detail_id AS row_key FROM order_details d WHERE d.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_id = d.order_id)
UNION
SELECT DISTINCT 'order_details' AS table_name, 'foreign_key:product_id' AS rule, d.order_detail_id AS row_key FROM order_details d WHERE d.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id)
