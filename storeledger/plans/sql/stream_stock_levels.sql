-- Final stock level per product with at least one counted distinct line event.
WITH e AS (SELECT DISTINCT * FROM line_events),
m AS (SELECT product_id, sum(quantity) AS moved FROM e GROUP BY product_id)
SELECT p.product_id, CAST(p.stock - m.moved AS BIGINT) AS stock_level, p.stock - m.moved < 0 AS oversold
FROM m JOIN products p ON m.product_id = p.product_id
