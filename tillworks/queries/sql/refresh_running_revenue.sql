WITH current_orders AS {upsert_orders}, current_lines AS {upsert_order_items}
SELECT *
FROM (
    WITH shop_orders AS (FROM current_orders), shop_order_items AS (FROM current_lines)
    SELECT * FROM {regional_running_revenue}
)
