SELECT o.order_id IS NOT NULL AS has_order, p.product_id IS NOT NULL AS has_product,
       o.customer_id IS NOT NULL AS has_customer, o.order_date IS NOT NULL AS has_date,
       count(*) AS line_count, round(sum(amount), 2)::DOUBLE AS total_revenue
FROM {priced_lines} l
LEFT JOIN shop_orders o ON o.order_id = l.order_id
LEFT JOIN shop_products p ON p.product_id = l.product_id
GROUP BY ALL
