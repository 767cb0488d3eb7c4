SELECT * FROM shop_orders WHERE order_date > TIMESTAMP '2025-06-15'
