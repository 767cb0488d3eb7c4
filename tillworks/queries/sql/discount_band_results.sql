SELECT category,
       CASE WHEN discount_percent > 100 THEN 110
            WHEN discount_percent > 0 THEN ceil(discount_percent / 10) * 10
            ELSE 0
       END::BIGINT AS discount_band,
       count(*) AS line_count,
       sum(greatest(quantity, 0))::BIGINT AS units_purchased,
       -sum(least(quantity, 0))::BIGINT AS units_returned,
       round(sum(amount), 2)::DOUBLE AS total_revenue,
       round(sum(coalesce(quantity::BIGINT * unit_price, 0) - amount), 2)::DOUBLE AS discount_given
FROM {priced_lines} JOIN shop_products USING (product_id)
GROUP BY ALL
