SELECT *, round((returned_items / nullif(total_items, 0))::DECIMAL(38, 12), 4)::DOUBLE AS return_rate
FROM (
    SELECT category,
           -sum(least(quantity, 0))::BIGINT AS returned_items,
           coalesce(sum(abs(quantity::BIGINT)), 0)::BIGINT AS total_items
    FROM shop_products JOIN shop_order_items USING (product_id)
    GROUP BY ALL
)
