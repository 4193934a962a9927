-- Emails without an '@' followed later by a '.'.
SELECT DISTINCT 'customers' AS table_name, 'email_pattern' AS rule, customer_id AS row_key FROM customers WHERE email IS NOT NULL AND NOT regexp_matches(email, '@.*[.]', 's')
