WITH export_customers AS (FROM raw_customers),
export_products AS (FROM raw_products),
export_orders AS (FROM raw_orders),
export_order_items AS (FROM raw_order_items),
checked AS {checked_cells},
rules AS (
    SELECT table_name, column_name, row_key,
           unnest(['primary_key', 'enum', 'cast', 'not_null', 'foreign_key']) AS rule,
           unnest(['error', 'error', 'error', 'warning', 'warning']) AS severity,
           unnest([
               repeated_key OR (is_key AND missing),
               bad_enum,
               bad_cast,
               missing AND NOT is_key AND column_name NOT IN ('email', 'customer_id'),
               NOT is_key AND column_name IN ('order_id', 'product_id') AND whole_number IS NOT NULL AND present IS NULL
           ]) AS broken
    FROM checked
    LEFT JOIN (SELECT DISTINCT column_name, whole_number, true AS present FROM checked WHERE is_key)
        USING (column_name, whole_number)
)
SELECT table_name, rule, column_name, row_key, severity FROM rules WHERE broken
