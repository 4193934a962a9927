-- Products whose gapped price rank inside their category is exactly 2.
WITH r AS (
  SELECT category, product_id, product_name, price,
         rank() OVER (PARTITION BY category ORDER BY price DESC NULLS FIRST) AS rk
  FROM products)
SELECT category, product_id, product_name, price FROM r WHERE rk = 2
