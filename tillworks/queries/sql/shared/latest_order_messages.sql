SELECT * FROM order_feed
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, event_id DESC) = 1
