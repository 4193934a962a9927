-- Distinct order lines with the accepted change of largest change id applied to the quantity.
WITH d AS (SELECT DISTINCT * FROM order_details),
ok AS (
  SELECT q.* FROM quantity_changes q
  WHERE q.new_quantity >= 0 AND q.order_detail_id IN (SELECT order_detail_id FROM order_details)),
win AS (SELECT order_detail_id, arg_max(new_quantity, change_id) AS new_quantity FROM ok GROUP BY order_detail_id)
SELECT d.order_detail_id, d.order_id, d.product_id, coalesce(w.new_quantity, d.quantity) AS quantity, d.subtotal
FROM d LEFT JOIN win w ON d.order_detail_id = w.order_detail_id
