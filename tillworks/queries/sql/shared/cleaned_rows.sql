-- Each cleaned row with its typed cells as a list, its errors and whether a load takes it.
WITH export_customers AS (FROM raw_customers),
export_products AS {cleaned_products},
export_orders AS (FROM raw_orders),
export_order_items AS {drop_orphan_items},
checked AS (
    SELECT table_name, row_no, key_name,
           arg_min(
               struct_pack(reason := if(bad_cast, 'cast', if(bad_enum, 'enum', 'missing_key')), column_name),
               column_no
           ) FILTER (bad_cast OR bad_enum OR (is_key AND missing)) AS fault,
           list(value ORDER BY column_name) AS cells,
           list(column_name ORDER BY column_name) AS names,
           max(whole_number) FILTER (is_key) AS id,
           bool_or(bad_cast OR bad_enum OR (is_key AND missing)) AS own_error,
           bool_or(repeated_key) AS repeated_key
    FROM {checked_cells}
    GROUP BY ALL
)
SELECT table_name, key_name, id, map(names, cells) AS cell, own_error, fault, repeated_key,
       count(DISTINCT cells) OVER same_key > 1 AS conflicting,
       NOT own_error AND NOT conflicting AND row_no = min(row_no) OVER same_key AS loads
FROM checked
WINDOW same_key AS (PARTITION BY table_name, id, own_error)
