WITH as_read AS (
    SELECT nullif(regexp_replace(COLUMNS(*), '^(NA|N/A|n/a|NULL|null|NaN|nan|None)$', ''), '') FROM raw_orders
), dated AS (WITH raw_orders AS (FROM as_read) SELECT * FROM {normalize_order_dates})
SELECT * FROM (WITH raw_orders AS (FROM dated) SELECT * FROM {fill_missing_customers})
