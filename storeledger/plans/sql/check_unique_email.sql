-- Customers whose exact email is held by another customer id.
SELECT DISTINCT 'customers' AS table_name, 'unique_email' AS rule, c.customer_id AS row_key FROM customers c WHERE EXISTS (SELECT 1 FROM customers x WHERE x.email = c.email AND x.customer_id <> c.customer_id)
