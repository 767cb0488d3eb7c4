SELECT *, 0::DOUBLE AS revenue FROM shop_order_items WHERE quantity = 0
