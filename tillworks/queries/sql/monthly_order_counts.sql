SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS order_count
FROM shop_orders
WHERE order_date >= TIMESTAMP '2024-06-15'
GROUP BY ALL
