SELECT customer_id,
       registration_date,
       strftime(registration_date, '%Y-%m') AS cohort_month,
       count(*) OVER (PARTITION BY date_trunc('month', registration_date)) AS cohort_size
FROM shop_customers
WHERE registration_date IS NOT NULL
