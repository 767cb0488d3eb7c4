WITH cleaned AS {cleaned_rows}
SELECT item_id, order_id, product_id, quantity, unit_price, discount_percent,
       customer_id, order_date, status, product_name, registration_date
FROM {loaded_order_items}
LEFT JOIN {loaded_orders} USING (order_id)
LEFT JOIN {loaded_products} USING (product_id)
LEFT JOIN {loaded_customers} USING (customer_id)
