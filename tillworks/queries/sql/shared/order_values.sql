-- Every stored order with its calendar day and the revenue of its lines.
SELECT o.*, o.order_date::DATE AS day, coalesce(sum(l.amount), 0) AS amount
FROM shop_orders o LEFT JOIN {priced_lines} l USING (order_id)
GROUP BY ALL
