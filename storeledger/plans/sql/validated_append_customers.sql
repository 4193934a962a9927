-- Every (signup, rule) a signup breaks, including emails already taken.
SELECT DISTINCT signup_id, rule FROM (
  SELECT signup_id, 'not_null:customer_name' AS rule FROM customer_signups WHERE customer_name IS NULL
  UNION ALL SELECT signup_id, 'not_null:phone' FROM customer_signups WHERE phone IS NULL
  UNION ALL SELECT signup_id, 'not_null:email' FROM customer_signups WHERE email IS NULL
  UNION ALL SELECT signup_id, 'email_pattern' FROM customer_signups
    WHERE email IS NOT NULL AND NOT regexp_matches(email, '@.*[.]', 's')
  UNION ALL SELECT signup_id, 'too_long:customer_name' FROM customer_signups WHERE length(customer_name) > 100
  UNION ALL SELECT signup_id, 'too_long:phone' FROM customer_signups WHERE length(phone) > 15
  UNION ALL SELECT signup_id, 'too_long:email' FROM customer_signups WHERE length(email) > 100
  UNION ALL SELECT signup_id, 'too_long:customer_address' FROM customer_signups WHERE length(customer_address) > 150
  UNION ALL SELECT s.signup_id, 'unique_email' FROM customer_signups s
    WHERE EXISTS (SELECT 1 FROM customer_signups x WHERE x.email = s.email AND x.signup_id <> s.signup_id)
       OR EXISTS (SELECT 1 FROM customers c WHERE c.email = s.email))
