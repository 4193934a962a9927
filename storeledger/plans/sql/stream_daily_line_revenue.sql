-- Lines, units and revenue per event date and product over distinct line events.
WITH e AS (SELECT DISTINCT * FROM line_events)
SELECT CAST(event_time AS DATE) AS event_date, product_id, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(subtotal) AS DECIMAL(20,2)) AS revenue
FROM e GROUP BY CAST(event_time AS DATE), product_id
