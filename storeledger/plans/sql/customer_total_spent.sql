-- Every customer id with the sum of its distinct orders' totals, 0 when none.
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
ids AS (SELECT DISTINCT customer_id FROM customers)
SELECT i.customer_id,
       CAST(coalesce((SELECT sum(o.total_amount) FROM o WHERE o.customer_id = i.customer_id), 0) AS DECIMAL(20,2)) AS total_spent
FROM ids i
