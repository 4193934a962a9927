-- Distinct order lines that have an accepted change, at the quantity of the largest change id.
WITH d AS (SELECT DISTINCT * FROM order_details),
ok AS (SELECT * FROM quantity_changes WHERE new_quantity >= 0),
win AS (SELECT order_detail_id, arg_max(new_quantity, change_id) AS q FROM ok GROUP BY order_detail_id)
SELECT d.order_detail_id, d.order_id, d.product_id, w.q AS quantity, d.subtotal
FROM d JOIN win w ON d.order_detail_id = w.order_detail_id
