-- Gapped price rank of every product inside its exact category; a null price ranks first.
SELECT category, product_id, product_name, price,
       CAST(rank() OVER (PARTITION BY category ORDER BY price DESC NULLS FIRST) AS INTEGER) AS price_rank
FROM products
