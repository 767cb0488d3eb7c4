SELECT DISTINCT item_id, order_id, sent_at
FROM item_feed line
WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
  AND NOT EXISTS (
      FROM order_feed message
      WHERE message.order_id = line.order_id AND message.sent_at <= line.sent_at + INTERVAL 24 HOUR
  )
