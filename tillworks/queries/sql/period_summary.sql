WITH ranges AS (SELECT DATE '2024-03-01' AS first_day, DATE '2024-03-31' AS last_day)
SELECT orders AS total_orders, round(amount, 2)::DOUBLE AS total_revenue, customers AS unique_customers
FROM {range_metrics}
