WITH sales AS (
    SELECT unnest(['daily', 'weekly', 'monthly']) AS grain,
           unnest([order_date, date_trunc('week', order_date), date_trunc('month', order_date)])::DATE AS period_start,
           product_id, product_name, amount
    FROM {priced_lines} JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE order_date IS NOT NULL
)
SELECT grain, period_start,
       row_number() OVER (PARTITION BY grain, period_start ORDER BY sum(amount) DESC, product_id) AS rank,
       product_id, product_name, round(sum(amount), 2)::DOUBLE AS revenue
FROM sales
GROUP BY grain, period_start, product_id, product_name
QUALIFY rank <= 3
