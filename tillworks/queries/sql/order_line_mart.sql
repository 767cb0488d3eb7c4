SELECT item_id, order_id, product_id, quantity, order_date, strftime(order_date, '%Y-%m') AS order_month,
       status, region_code, customer_id, customer_type, product_name, category, amount::DOUBLE AS revenue
FROM {priced_lines}
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN shop_products USING (product_id)
