-- The three customers with the largest sum of distinct order totals; ties by smaller id.
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
names AS (SELECT customer_id, min(customer_name) AS customer_name FROM customers GROUP BY customer_id),
spent AS (
  SELECT customer_id, sum(total_amount) AS total_spent
  FROM o WHERE customer_id IS NOT NULL
  GROUP BY customer_id HAVING sum(total_amount) IS NOT NULL)
SELECT s.customer_id, n.customer_name, CAST(s.total_spent AS DECIMAL(20,2)) AS total_spent
FROM spent s JOIN names n USING (customer_id)
ORDER BY s.total_spent DESC, s.customer_id
LIMIT 3
