WITH sales AS (
    SELECT sent_at::DATE + unnest([0, 1, 2, 3, 4, 5, 6]) AS window_end, product_id, product_name, amount
    FROM {priced_feed_lines} JOIN shop_products USING (product_id)
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY sum(amount) DESC, product_id) AS rank,
       product_id, product_name, round(sum(amount), 2)::DOUBLE AS revenue
FROM sales
GROUP BY window_end, product_id, product_name
QUALIFY rank <= 3
