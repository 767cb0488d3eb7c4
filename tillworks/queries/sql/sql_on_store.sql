WITH cleaned AS {cleaned_rows}, shop_order_items AS {loaded_order_items}
SELECT customer_type, status, category, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, round(sum(amount), 2)::DOUBLE AS total_revenue
FROM {priced_lines}
JOIN {loaded_orders} USING (order_id)
JOIN {loaded_products} USING (product_id)
LEFT JOIN {loaded_customers} USING (customer_id)
GROUP BY ALL
