SELECT customer_id,
       date_trunc('month', order_date) AS month,
       CASE WHEN sum(amount) < 5000 THEN 'Low' WHEN sum(amount) <= 10000 THEN 'Medium' ELSE 'High' END AS tier
FROM shop_orders JOIN {priced_lines} USING (order_id)
WHERE customer_id IS NOT NULL
GROUP BY 1, 2
