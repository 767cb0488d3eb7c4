SELECT customer_id, sum(amount) AS amount
FROM shop_orders JOIN {priced_lines} USING (order_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
