-- One row per cell of the four export_ tables, with its typed value and its errors.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *
    FROM (
        SELECT 'customers' AS table_name,
               ['customer_id', 'customer_name', 'email', 'registration_date', 'customer_type'] AS names,
               [customer_id, customer_name, email, registration_date, customer_type] AS cells
        FROM export_customers
        UNION ALL
        SELECT 'products',
               ['product_id', 'product_name', 'category', 'subcategory', 'cost_price'],
               [product_id, product_name, category, subcategory, cost_price]
        FROM export_products
        UNION ALL
        SELECT 'orders',
               ['order_id', 'customer_id', 'order_date', 'status', 'region_code'],
               [order_id, customer_id, order_date, status, region_code]
        FROM export_orders
        UNION ALL
        SELECT 'order_items',
               ['item_id', 'order_id', 'product_id', 'quantity', 'unit_price', 'discount_percent'],
               [item_id, order_id, product_id, quantity, unit_price, discount_percent]
        FROM export_order_items
    )
), cells AS (
    SELECT *,
           column_name = key_name AS is_key,
           regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare
    FROM (
        SELECT table_name, row_no, names[1] AS key_name, cells[1] AS row_key,
               unnest(names) AS column_name, unnest(cells) AS cell,
               generate_subscripts(names, 1) AS column_no
        FROM numbered
    )
), typed AS (
    SELECT *,
           CASE WHEN NOT regexp_full_match(bare, '[+-]?[0-9]+') THEN NULL
                WHEN column_name = 'quantity' THEN try_cast(bare AS INTEGER)
                WHEN ends_with(column_name, '_id') THEN try_cast(bare AS BIGINT)
           END AS whole_number,
           CASE WHEN NOT regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN NULL
                WHEN ends_with(column_name, '_price') THEN try_cast(bare AS DECIMAL(12, 2))
                WHEN column_name = 'discount_percent' THEN try_cast(bare AS DECIMAL(5, 2))
           END AS decimal_number,
           CASE WHEN NOT ends_with(column_name, '_date') OR regexp_matches(bare, '^0000|0000$') THEN NULL
                WHEN regexp_full_match(bare, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
                    THEN try_strptime(bare, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(bare, '\d\d?-\d\d?-\d{4}') THEN try_strptime(bare, '%d-%m-%Y')
           END AS moment
    FROM cells
), judged AS (
    SELECT *,
           coalesce(bare, '') = ''
               OR cell IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
               OR (ends_with(column_name, '_date') AND moment IS NULL)
               OR (table_name = 'orders' AND column_name = 'customer_id' AND cell = 'UNKNOWN') AS missing
    FROM typed
)
SELECT *,
       CASE WHEN NOT missing
            THEN coalesce(whole_number::VARCHAR, decimal_number::VARCHAR, moment::VARCHAR, cell)
       END AS value,
       is_key AND whole_number IS NOT NULL
           AND count(*) OVER (PARTITION BY table_name, column_name, whole_number) > 1 AS repeated_key,
       NOT missing AND regexp_matches(column_name, '(_id|quantity|_price|_percent)$')
           AND whole_number IS NULL AND decimal_number IS NULL AS bad_cast,
       CASE column_name
           WHEN 'status' THEN missing OR cell NOT IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')
           WHEN 'customer_type' THEN missing OR cell NOT IN ('REGULAR', 'PREMIUM', 'VIP')
           ELSE false
       END AS bad_enum
FROM judged
