WITH lines AS (SELECT * FROM shop_order_items LEFT JOIN shop_orders USING (order_id))
SELECT back.item_id, back.product_id, back.customer_id, sold.item_id AS purchase_item_id,
       back.order_date::DATE - sold.order_date::DATE AS days_to_return
FROM lines back
LEFT JOIN (FROM lines WHERE quantity > 0) sold
    ON sold.customer_id = back.customer_id AND sold.product_id = back.product_id AND sold.order_date < back.order_date
WHERE back.quantity < 0
QUALIFY row_number() OVER (PARTITION BY back.item_id ORDER BY sold.order_date DESC, sold.item_id DESC) = 1
