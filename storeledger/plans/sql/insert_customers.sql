-- Every signup as a new customer numbered after the highest customer id, in signup id order.
SELECT signup_id,
       (SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY signup_id) AS customer_id,
       customer_name, phone, email, customer_address,
       TIMESTAMP '2026-12-31 23:59:59' AS email_registration_date
FROM customer_signups
