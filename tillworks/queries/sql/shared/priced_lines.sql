-- The stored lines with their exact net revenue.
SELECT *,
       coalesce(quantity::DECIMAL(20, 0) * unit_price, 0)
           * (100 - coalesce(discount_percent, 0)) * 0.01 AS amount
FROM shop_order_items
