SELECT order_id, status, customer_id, changed_at, message_count, placed_at, delivered_at
FROM {latest_order_messages}
JOIN (
    SELECT order_id, count(DISTINCT event_id) AS message_count,
           min(changed_at) FILTER (status = 'PLACED') AS placed_at,
           min(changed_at) FILTER (status = 'DELIVERED') AS delivered_at
    FROM order_feed
    GROUP BY order_id
) USING (order_id)
