WITH points AS (
    SELECT category, subcategory, coalesce(discount_percent, 0)::DOUBLE AS x, quantity AS y
    FROM shop_order_items JOIN shop_products USING (product_id)
)
SELECT category, subcategory, count(*) AS line_count,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM points
WHERE y > 0 AND x BETWEEN 0 AND 100
GROUP BY category, subcategory
