-- Orders that contain both products of a pair, and orders that contain each of them.
WITH items AS (
  SELECT DISTINCT order_id, product_id FROM order_details
  WHERE order_id IN (SELECT order_id FROM purchase_orders)
    AND product_id IN (SELECT product_id FROM products)
),
counts AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY a.product_id, b.product_id
)
SELECT pairs.product_id, other_product_id, orders_together, c.n AS product_orders, d.n AS other_product_orders
FROM pairs JOIN counts c ON pairs.product_id = c.product_id
JOIN counts d ON other_product_id = d.product_id
