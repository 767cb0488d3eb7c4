SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL
EXCEPT
SELECT customer_id FROM shop_orders WHERE status = 'DELIVERED'
