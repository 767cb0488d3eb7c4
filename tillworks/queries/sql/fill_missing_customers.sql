SELECT * REPLACE (if(customer_was_missing, 'UNKNOWN', customer_id) AS customer_id)
FROM (
    SELECT *,
           regexp_full_match(coalesce(customer_id, ''), '[\t-\r\x85\pZ]*|NA|N/A|n/a|NULL|null|NaN|nan|None')
               AS customer_was_missing
    FROM raw_orders
)
