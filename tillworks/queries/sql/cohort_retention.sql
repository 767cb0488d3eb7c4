SELECT *, round((active_customers * 100 / cohort_size)::DECIMAL(38, 10), 2)::DOUBLE AS retention_rate_percent
FROM (
    SELECT cohort_month, cohort_size, date_diff('month', registration_date, order_date) AS month_offset,
           count(DISTINCT customer_id) AS active_customers
    FROM {cohort_members} JOIN shop_orders USING (customer_id)
    GROUP BY ALL
)
WHERE month_offset IN (0, 1, 2, 3)
