-- Units per exact product name over distinct lines, with a gapped rank (null totals last).
WITH d AS (SELECT DISTINCT * FROM order_details),
t AS (
  SELECT p.product_name, CAST(sum(d.quantity) AS BIGINT) AS total_quantity
  FROM d JOIN products p ON d.product_id = p.product_id
  GROUP BY p.product_name)
SELECT product_name, total_quantity,
       CAST(rank() OVER (ORDER BY total_quantity DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM t
