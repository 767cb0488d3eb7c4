SELECT customer_id, round(amount, 2)::DOUBLE AS revenue, round(so_far, 2)::DOUBLE AS cumulative_revenue,
       round((so_far * 100 / nullif(total, 0))::DECIMAL(38, 10), 2)::DOUBLE AS cumulative_percent
FROM (
    SELECT *, sum(amount) OVER (ORDER BY amount DESC, customer_id) AS so_far, sum(amount) OVER () AS total
    FROM {customer_values}
)
