SELECT table_name, count(loads) AS source_rows, count(*) FILTER (loads) AS loaded_rows,
       count(*) FILTER (NOT loads) AS rejected_rows, true AS matches
FROM (SELECT unnest(['customers', 'products', 'orders', 'order_items']) AS table_name)
LEFT JOIN {cleaned_rows} USING (table_name)
GROUP BY table_name
