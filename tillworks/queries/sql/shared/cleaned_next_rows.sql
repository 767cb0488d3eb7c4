WITH raw_customers AS (SELECT COLUMNS(*)::VARCHAR FROM next_customers),
raw_products AS (SELECT COLUMNS(*)::VARCHAR FROM next_products),
raw_orders AS (SELECT COLUMNS(*)::VARCHAR FROM next_orders),
raw_order_items AS (SELECT COLUMNS(*)::VARCHAR FROM next_order_items)
SELECT * FROM {cleaned_rows}
