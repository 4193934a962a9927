-- Per product id: line subtotals in the month of 2026-12-15 and each of the five months before.
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
d AS (SELECT DISTINCT * FROM order_details),
j AS (
  SELECT d.product_id, d.subtotal AS amount,
         (year(DATE '2026-12-15') * 12 + month(DATE '2026-12-15'))
           - (year(o.order_date) * 12 + month(o.order_date)) AS k
  FROM d JOIN o ON d.order_id = o.order_id)
SELECT j.product_id, p.product_name,
  CAST(coalesce(sum(CASE WHEN k = 5 THEN amount END), 0) AS DECIMAL(20,2)) AS months_ago_5,
  CAST(coalesce(sum(CASE WHEN k = 4 THEN amount END), 0) AS DECIMAL(20,2)) AS months_ago_4,
  CAST(coalesce(sum(CASE WHEN k = 3 THEN amount END), 0) AS DECIMAL(20,2)) AS months_ago_3,
  CAST(coalesce(sum(CASE WHEN k = 2 THEN amount END), 0) AS DECIMAL(20,2)) AS months_ago_2,
  CAST(coalesce(sum(CASE WHEN k = 1 THEN amount END), 0) AS DECIMAL(20,2)) AS months_ago_1,
  CAST(coalesce(sum(CASE WHEN k = 0 THEN amount END), 0) AS DECIMAL(20,2)) AS current_month
FROM j JOIN products p ON j.product_id = p.product_id
GROUP BY j.product_id, p.product_name
