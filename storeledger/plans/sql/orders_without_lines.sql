-- Distinct orders that no order line refers to.
SELECT DISTINCT order_id, customer_id, order_date, total_amount
FROM purchase_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.order_id = o.order_id)
