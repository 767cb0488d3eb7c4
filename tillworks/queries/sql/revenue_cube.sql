SELECT grouping(region_code, category, order_month)::BIGINT AS rolled_up, region_code, category, order_month,
       round(sum(amount), 2)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS known_customers
FROM {priced_lines}
JOIN (SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM shop_orders) USING (order_id)
JOIN shop_products USING (product_id)
GROUP BY CUBE (region_code, category, order_month)
HAVING count(*) > 0
