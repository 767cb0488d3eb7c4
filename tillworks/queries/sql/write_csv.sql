SELECT customer_id::VARCHAR AS customer_id, nullif(customer_name, '') AS customer_name, nullif(email, '') AS email,
       strftime(registration_date, '%Y-%m-%d %H:%M:%S') AS registration_date, customer_type
FROM shop_customers
