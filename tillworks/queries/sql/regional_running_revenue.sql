WITH days AS (
    SELECT region_code, order_date::DATE AS day, sum(amount) AS amount
    FROM {priced_lines} JOIN shop_orders USING (order_id)
    GROUP BY ALL
)
SELECT region_code, day AS order_date, round(amount, 2)::DOUBLE AS daily_revenue,
       round(sum(amount) OVER (PARTITION BY region_code ORDER BY day NULLS FIRST), 2)::DOUBLE AS running_total
FROM days
