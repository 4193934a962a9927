-- Stock per product after subtracting distinct line events' quantities.
WITH e AS (SELECT DISTINCT * FROM line_events),
m AS (SELECT product_id, sum(quantity) AS moved FROM e WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id, CAST(p.stock - coalesce(m.moved, 0) AS BIGINT) AS stock,
       p.stock - coalesce(m.moved, 0) < 0 AS below_zero
FROM products p LEFT JOIN m ON p.product_id = m.product_id
