WITH cells AS (
    SELECT 'customers' AS table_name, * FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products', * FROM raw_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'orders', * FROM raw_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_items', * FROM raw_order_items UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), valued AS (
    SELECT table_name, column_name,
           CASE WHEN cell NOT IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
                 AND NOT regexp_full_match(cell, '[\t-\r\x85\pZ]*') THEN cell
           END AS value,
           count(value) OVER (PARTITION BY table_name, column_name, value) AS copies
    FROM cells
), every_column AS (
    SELECT table_name[5:] AS table_name, column_name
    FROM information_schema.columns WHERE starts_with(table_name, 'raw_')
)
SELECT table_name, column_name, count(copies) AS row_count, count(copies) - count(value) AS missing_rows,
       count(DISTINCT value) AS distinct_values,
       min(length(value)) AS min_length, max(length(value)) AS max_length,
       first(value ORDER BY copies DESC, value) AS top_value, coalesce(max(copies), 0) AS top_value_rows
FROM every_column LEFT JOIN valued USING (table_name, column_name)
GROUP BY ALL
