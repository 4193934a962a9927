-- Distinct orders whose total is not (null-safely) the sum of their distinct lines.
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
d AS (SELECT DISTINCT * FROM order_details),
lt AS (SELECT order_id, sum(subtotal) AS line_total FROM d GROUP BY order_id)
SELECT o.order_id, o.total_amount,
       CAST(lt.line_total AS DECIMAL(20,2)) AS line_total,
       CAST(o.total_amount - lt.line_total AS DECIMAL(21,2)) AS difference
FROM o LEFT JOIN lt ON o.order_id = lt.order_id
WHERE o.total_amount IS DISTINCT FROM lt.line_total
