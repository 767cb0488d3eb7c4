SELECT category, product_name, round(sum(amount), 2)::DOUBLE AS total_revenue,
       dense_rank() OVER (PARTITION BY category ORDER BY sum(amount) DESC) AS rank_in_category
FROM {priced_lines} JOIN shop_products USING (product_id)
GROUP BY category, product_name
