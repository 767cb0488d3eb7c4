SELECT order_id, customer_id, order_date, status, region_code, event_id AS last_event_id
FROM {latest_order_messages}
UNION ALL
SELECT *, NULL FROM shop_orders ANTI JOIN order_feed USING (order_id)
