-- Final appended lines: one per distinct line event id.
SELECT DISTINCT order_detail_id, order_id, product_id, quantity, subtotal FROM line_events
