SELECT product_id, product_name,
       sum(greatest(quantity, 0))::BIGINT AS units_purchased,
       -sum(least(quantity, 0))::BIGINT AS units_returned
FROM shop_products JOIN shop_order_items USING (product_id)
GROUP BY ALL
HAVING sum(quantity) < 0
