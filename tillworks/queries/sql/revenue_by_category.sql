SELECT category, round(sum(amount), 2)::DOUBLE AS total_revenue
FROM {priced_lines} JOIN shop_products USING (product_id)
GROUP BY ALL
