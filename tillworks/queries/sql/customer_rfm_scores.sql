WITH activity AS (
    SELECT customer_id, DATE '2025-06-15' - max(day) AS recency_days, count(*) AS order_count, sum(amount) AS spent
    FROM {order_values}
    WHERE customer_id IS NOT NULL AND day < DATE '2025-06-15'
    GROUP BY customer_id
)
SELECT customer_id, recency_days, order_count, round(spent, 2)::DOUBLE AS total_value,
       1 + 4 * (rank() OVER (ORDER BY recency_days) - 1) // count(*) OVER () AS recency_score,
       1 + 4 * (rank() OVER (ORDER BY order_count DESC) - 1) // count(*) OVER () AS frequency_score,
       1 + 4 * (rank() OVER (ORDER BY spent DESC) - 1) // count(*) OVER () AS value_score
FROM activity
