WITH accepted AS (
    SELECT DISTINCT * EXCLUDE (sent_at)
    FROM item_feed
    WHERE order_id IN (SELECT order_id FROM shop_orders UNION SELECT order_id FROM order_feed)
), different AS (FROM accepted EXCEPT FROM shop_order_items)
SELECT *, if(item_id IN (SELECT item_id FROM shop_order_items), 'updated', 'inserted') AS outcome FROM different
UNION ALL
SELECT *, 'unchanged' FROM shop_order_items ANTI JOIN different USING (item_id)
