SELECT table_name, finding,
       nullif(regexp_replace(COLUMNS(['row_key', 'bad_value']), '^(NA|N/A|n/a|NULL|null|NaN|nan|None)$', ''), '')
FROM (
    SELECT 'customers' AS table_name, 'invalid_email' AS finding, customer_id AS row_key, email AS bad_value
    FROM {invalid_emails}
    UNION ALL
    SELECT 'order_items', 'orphan_item', item_id, order_id FROM {orphan_items}
)
