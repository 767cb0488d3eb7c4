SELECT DISTINCT order_id, product_id FROM shop_order_items SEMI JOIN shop_products USING (product_id)
