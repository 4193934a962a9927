-- Each distinct order with its total replaced by the sum of its distinct lines when it has lines.
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
d AS (SELECT DISTINCT * FROM order_details),
lt AS (SELECT order_id, sum(subtotal) AS line_total, count(*) AS n FROM d GROUP BY order_id)
SELECT o.order_id, o.total_amount AS old_total_amount,
       CAST(CASE WHEN lt.n IS NOT NULL THEN lt.line_total ELSE o.total_amount END AS DECIMAL(20,2)) AS total_amount,
       lt.n IS NOT NULL AS has_lines
FROM o LEFT JOIN lt ON o.order_id = lt.order_id
