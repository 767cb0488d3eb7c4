WITH ranges AS (
    SELECT last::DATE - 29 AS first_day, last::DATE AS last_day
    FROM generate_series(DATE '2023-01-01', DATE '2025-06-14', INTERVAL 1 DAY) days(last)
)
SELECT last_day AS window_end,
       orders AS total_orders, round(amount, 2)::DOUBLE AS total_revenue, customers AS unique_customers
FROM {range_metrics}
