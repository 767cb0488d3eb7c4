SELECT 'orders' AS table_name, 'dates_fixed' AS metric, count(*) AS row_count
FROM {normalize_order_dates} WHERE date_was_fixed
UNION ALL SELECT 'orders', 'dates_unparseable', count(*) FROM {normalize_order_dates} WHERE date_unparseable
UNION ALL SELECT 'orders', 'customers_missing', count(*) FROM {fill_missing_customers} WHERE customer_was_missing
UNION ALL SELECT 'products', 'names_changed', count(*) FROM {cleaned_products} WHERE name_was_changed
UNION ALL SELECT 'customers', 'emails_invalid', count(*) FROM {invalid_emails}
UNION ALL SELECT 'order_items', 'orphans_dropped', count(*) FROM {orphan_items}
UNION ALL SELECT 'customers', 'rows_after_cleaning', count(*) FROM raw_customers
UNION ALL SELECT 'products', 'rows_after_cleaning', count(*) FROM raw_products
UNION ALL SELECT 'orders', 'rows_after_cleaning', count(*) FROM raw_orders
UNION ALL SELECT 'order_items', 'rows_after_cleaning', count(*) FROM {drop_orphan_items}
