SELECT unnest(['orphan_item', 'discount_above_100', 'zero_quantity']) AS rule,
       count(*) AS checked_rows,
       unnest([
           count(*) FILTER (status IS NULL), count(*) FILTER (discount_percent > 100), count(*) FILTER (quantity = 0)
       ]) AS flagged_rows
FROM shop_order_items LEFT JOIN shop_orders USING (order_id)
UNION ALL
SELECT 'future_order', count(*), count(*) FILTER (order_date > TIMESTAMP '2025-06-15') FROM shop_orders
