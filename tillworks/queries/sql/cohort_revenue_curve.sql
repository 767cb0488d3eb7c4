WITH cells AS (
    SELECT cohort_month, cohort_size, date_diff('month', registration_date, order_date) AS month_offset,
           sum(amount) AS earned
    FROM {cohort_members} JOIN shop_orders USING (customer_id) JOIN {priced_lines} USING (order_id)
    GROUP BY ALL
)
SELECT cohort_month, month_offset, cohort_size, round(earned, 2)::DOUBLE AS revenue,
       round((sum(earned) OVER life / cohort_size)::DECIMAL(38, 9), 2)::DOUBLE AS cumulative_revenue_per_customer
FROM cells
WHERE month_offset >= 0
WINDOW life AS (PARTITION BY cohort_month ORDER BY month_offset)
