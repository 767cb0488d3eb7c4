SELECT *, round((returned_items / nullif(total_items, 0))::DECIMAL(38, 12), 4)::DOUBLE AS return_rate
FROM (
    SELECT sent_at::DATE AS sent_day, category, round(sum(amount), 2)::DOUBLE AS total_revenue,
           -sum(least(quantity, 0))::BIGINT AS returned_items,
           coalesce(sum(abs(quantity::BIGINT)), 0)::BIGINT AS total_items
    FROM {priced_feed_lines} JOIN shop_products USING (product_id)
    GROUP BY ALL
)
