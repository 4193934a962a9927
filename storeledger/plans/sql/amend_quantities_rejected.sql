-- Quantity changes refused: unknown line first, then a null or negative quantity.
SELECT change_id, order_detail_id, new_quantity,
       CASE WHEN order_detail_id NOT IN (SELECT order_detail_id FROM order_details) THEN 'unknown_line'
            ELSE 'bad_quantity' END AS reason
FROM quantity_changes
WHERE order_detail_id NOT IN (SELECT order_detail_id FROM order_details)
   OR new_quantity IS NULL OR new_quantity < 0
