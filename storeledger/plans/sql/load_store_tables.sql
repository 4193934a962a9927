-- Per store table: distinct rows breaking each rule, and the distinct rows accepted.
WITH c AS (SELECT DISTINCT * FROM customers),
p AS (SELECT DISTINCT * FROM products),
o AS (SELECT DISTINCT * FROM purchase_orders),
d AS (SELECT DISTINCT * FROM order_details),
c_rules AS (
  SELECT c.*, list_filter([
    CASE WHEN customer_name IS NULL THEN 'not_null:customer_name' END,
    CASE WHEN phone IS NULL THEN 'not_null:phone' END,
    CASE WHEN email IS NULL THEN 'not_null:email' END,
    CASE WHEN email IS NOT NULL AND NOT regexp_matches(email, '@.*[.]', 's') THEN 'email_pattern' END,
    CASE WHEN length(customer_name) > 100 THEN 'too_long:customer_name' END,
    CASE WHEN length(phone) > 15 THEN 'too_long:phone' END,
    CASE WHEN length(email) > 100 THEN 'too_long:email' END,
    CASE WHEN length(customer_address) > 150 THEN 'too_long:customer_address' END,
    CASE WHEN (SELECT count(*) FROM c x WHERE x.customer_id = c.customer_id) > 1 THEN 'primary_key' END,
    CASE WHEN EXISTS (SELECT 1 FROM c x WHERE x.email = c.email AND x.customer_id <> c.customer_id) THEN 'unique_email' END
  ], lambda r: r IS NOT NULL) AS broken FROM c),
p_rules AS (
  SELECT p.*, list_filter([
    CASE WHEN product_name IS NULL THEN 'not_null:product_name' END,
    CASE WHEN category IS NULL THEN 'not_null:category' END,
    CASE WHEN price IS NULL THEN 'not_null:price' END,
    CASE WHEN stock IS NULL THEN 'not_null:stock' END,
    CASE WHEN price < 0 THEN 'non_negative:price' END,
    CASE WHEN stock < 0 THEN 'non_negative:stock' END,
    CASE WHEN length(product_name) > 100 THEN 'too_long:product_name' END,
    CASE WHEN length(category) > 100 THEN 'too_long:category' END,
    CASE WHEN (SELECT count(*) FROM p x WHERE x.product_id = p.product_id) > 1 THEN 'primary_key' END
  ], lambda r: r IS NOT NULL) AS broken FROM p),
o_rules AS (
  SELECT o.*, list_filter([
    CASE WHEN total_amount IS NULL THEN 'not_null:total_amount' END,
    CASE WHEN shipping_address IS NULL THEN 'not_null:shipping_address' END,
    CASE WHEN total_amount < 0 THEN 'non_negative:total_amount' END,
    CASE WHEN length(shipping_address) > 150 THEN 'too_long:shipping_address' END,
    CASE WHEN (SELECT count(*) FROM o x WHERE x.order_id = o.order_id) > 1 THEN 'primary_key' END
  ], lambda r: r IS NOT NULL) AS broken FROM o),
d_rules AS (
  SELECT d.*, list_filter([
    CASE WHEN quantity IS NULL THEN 'not_null:quantity' END,
    CASE WHEN subtotal IS NULL THEN 'not_null:subtotal' END,
    CASE WHEN quantity < 0 THEN 'non_negative:quantity' END,
    CASE WHEN subtotal < 0 THEN 'non_negative:subtotal' END,
    CASE WHEN (SELECT count(*) FROM d x WHERE x.order_detail_id = d.order_detail_id) > 1 THEN 'primary_key' END
  ], lambda r: r IS NOT NULL) AS broken FROM d),
all_rules AS (
  SELECT 'customers' AS table_name, broken FROM c_rules
  UNION ALL SELECT 'products', broken FROM p_rules
  UNION ALL SELECT 'purchase_orders', broken FROM o_rules
  UNION ALL SELECT 'order_details', broken FROM d_rules)
SELECT table_name, rule, count(*) AS rows
FROM (SELECT table_name, unnest(broken) AS rule FROM all_rules)
GROUP BY table_name, rule
UNION ALL
SELECT t.table_name, 'accepted', count(a.table_name)
FROM (VALUES ('customers'), ('products'), ('purchase_orders'), ('order_details')) AS t(table_name)
LEFT JOIN (SELECT table_name FROM all_rules WHERE len(broken) = 0) a ON a.table_name = t.table_name
GROUP BY t.table_name
