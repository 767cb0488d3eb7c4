WITH stored AS (
    SELECT 'customers' AS table_name, customer_id AS row_key,
           ['customer_name', 'email', 'registration_date', 'customer_type'] AS names,
           [customer_name, email, registration_date::VARCHAR, customer_type] AS old
    FROM shop_customers
    UNION ALL
    SELECT 'products', product_id, ['product_name', 'category', 'subcategory', 'cost_price'],
           [product_name, category, subcategory, cost_price::VARCHAR]
    FROM shop_products
    UNION ALL
    SELECT 'orders', order_id, ['customer_id', 'order_date', 'status', 'region_code'],
           [customer_id::VARCHAR, order_date::VARCHAR, status, region_code]
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', item_id, ['order_id', 'product_id', 'quantity', 'unit_price', 'discount_percent'],
           [order_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR, unit_price::VARCHAR, discount_percent::VARCHAR]
    FROM shop_order_items
), sent AS (
    SELECT table_name, id AS row_key, cell FROM {cleaned_next_rows} WHERE loads
)
SELECT table_name, row_key,
       CASE WHEN old IS NULL THEN 'added' WHEN cell IS NULL THEN 'dropped' ELSE 'changed' END AS change,
       if(change = 'changed',
          array_to_string([name FOR name, i IN names IF old[i] IS DISTINCT FROM cell[name]], ','),
          NULL) AS changed_columns
FROM stored FULL JOIN sent USING (table_name, row_key)
WHERE change <> 'changed' OR changed_columns <> ''
