SELECT item_id, strftime(order_date, '%Y-%m') AS order_month, amount
FROM {priced_lines} JOIN shop_orders USING (order_id)
