SELECT item_id, discount_percent,
       coalesce(discount_percent > 100, false) AS discount_invalid,
       NOT discount_invalid AS kept_on_reject,
       if(discount_invalid, 100, discount_percent)::DECIMAL(5, 2) AS clipped_discount_percent
FROM shop_order_items
