SELECT customer_id, email
FROM raw_customers
WHERE email IS NULL OR strpos(email, '@') <= 1 OR NOT contains(email[strpos(email, '@'):], '.')
