WITH monthly AS (
    SELECT category, product_id, date_trunc('month', order_date) AS first_day,
           sum(if(quantity > 0, quantity, 0)) AS u,
           sum(if(quantity > 0, coalesce(quantity::DECIMAL(20, 0) * unit_price, 0), 0)) AS g,
           g - sum(if(quantity > 0, amount, 0)) AS d,
           sum(if(quantity < 0, amount, 0)) AS r
    FROM {priced_lines} JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2, 3
), paired AS (
    SELECT coalesce(n.category, p.category) AS category,
           coalesce(n.first_day, p.first_day + INTERVAL 1 YEAR) AS later_month,
           n.u AS units, p.u AS units0, coalesce(n.g, 0) AS gross, coalesce(p.g, 0) AS gross0,
           coalesce(p.d, 0) - coalesce(n.d, 0) AS discounts, coalesce(n.r, 0) - coalesce(p.r, 0) AS returned,
           -- Rounded to whole cents in integers, since DuckDB divides decimals as doubles.
           CASE WHEN n.u > 0 AND p.u > 0
                THEN (sign(p.g) * ((2 * n.u * abs(p.g * 100)::HUGEINT + p.u) // (2 * p.u)))::DECIMAL(30, 0) * 0.01
           END AS b
    FROM monthly n FULL JOIN monthly p
        ON n.product_id = p.product_id AND n.first_day = p.first_day + INTERVAL 1 YEAR
)
SELECT category, strftime(later_month, '%Y-%m') AS order_month,
       round(sum(gross - gross0 + discounts + returned), 2)::DOUBLE AS revenue_change,
       round(coalesce(sum(b - gross0), 0), 2)::DOUBLE AS volume_effect,
       round(coalesce(sum(gross - b), 0), 2)::DOUBLE AS price_effect,
       round(sum(if(b IS NULL, gross - gross0, 0)), 2)::DOUBLE AS range_effect,
       round(sum(discounts), 2)::DOUBLE AS discount_effect,
       round(sum(returned), 2)::DOUBLE AS returns_effect
FROM paired
GROUP BY ALL HAVING count(units) > 0 AND count(units0) > 0
