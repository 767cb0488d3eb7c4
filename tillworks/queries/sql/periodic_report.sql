WITH ranges AS (
    SELECT grain, start::DATE AS first_day, (start + step)::DATE - 1 AS last_day
    FROM (
        SELECT grain, step, unnest(generate_series(TIMESTAMP '2023-05-01', TIMESTAMP '2025-01-01', step)) AS start
        FROM (VALUES ('daily', INTERVAL 1 DAY), ('weekly', INTERVAL 7 DAY), ('monthly', INTERVAL 1 MONTH)) g(grain, step)
    )
), compared AS (
    SELECT *, lag(orders) OVER w AS old_orders, lag(amount) OVER w AS old_amount, lag(customers) OVER w AS old_customers
    FROM {range_metrics}
    WINDOW w AS (PARTITION BY grain ORDER BY first_day)
)
SELECT grain, first_day AS period_start,
       orders AS total_orders, round(amount, 2)::DOUBLE AS total_revenue, customers AS unique_customers,
       round(((orders - old_orders) * 100 / nullif(old_orders, 0))::DECIMAL(38, 10), 2)::DOUBLE AS orders_change_percent,
       round(((amount - old_amount) * 100 / nullif(old_amount, 0))::DECIMAL(38, 10), 2)::DOUBLE AS revenue_change_percent,
       round(((customers - old_customers) * 100 / nullif(old_customers, 0))::DECIMAL(38, 10), 2)::DOUBLE
           AS customers_change_percent
FROM compared
WHERE last_day >= DATE '2024-01-10' AND first_day <= DATE '2024-12-20'
