WITH months AS (
    SELECT date_trunc('month', order_date) AS first_day, sum(amount) AS amount
    FROM {priced_lines} JOIN shop_orders USING (order_id)
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT e.amount FROM months e WHERE e.first_day + INTERVAL 1 YEAR = m.first_day) AS base
    FROM months m
)
SELECT year(first_day) AS year, month(first_day) AS month,
       round(amount, 2)::DOUBLE AS revenue,
       round(base, 2)::DOUBLE AS prev_year_revenue,
       round(((amount - base) * 100 / nullif(base, 0))::DECIMAL(38, 10), 2)::DOUBLE AS yoy_growth_percent
FROM compared
