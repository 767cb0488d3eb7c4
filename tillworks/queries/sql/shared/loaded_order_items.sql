SELECT cell['item_id']::BIGINT AS item_id, cell['order_id']::BIGINT AS order_id,
       cell['product_id']::BIGINT AS product_id, cell['quantity']::INTEGER AS quantity,
       cell['unit_price']::DECIMAL(12, 2) AS unit_price, cell['discount_percent']::DECIMAL(5, 2) AS discount_percent
FROM cleaned WHERE loads AND table_name = 'order_items'
