WITH totals AS (
    SELECT product_id, category, cost_price,
           sum(greatest(quantity, 0))::BIGINT AS units_purchased,
           -sum(least(quantity, 0))::BIGINT AS units_returned,
           count(DISTINCT customer_id) FILTER (quantity > 0) AS buyers,
           coalesce(sum(amount), 0) AS earned
    FROM shop_products
    LEFT JOIN {priced_lines} USING (product_id)
    LEFT JOIN shop_orders USING (order_id)
    GROUP BY ALL
)
SELECT product_id, category, units_purchased, units_returned, buyers,
       round(earned, 2)::DOUBLE AS total_revenue,
       round(earned - cost_price * (units_purchased - units_returned), 2)::DOUBLE AS margin,
       dense_rank() OVER (PARTITION BY category ORDER BY earned DESC) AS rank_in_category
FROM totals
