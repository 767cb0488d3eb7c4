WITH parsed AS (
    SELECT *,
           replace(regexp_replace(order_date, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '0000', 'x') AS bare,
           try_strptime(regexp_extract(bare, '^\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d$'), '%Y-%m-%d %H:%M:%S')
               AS standard,
           try_strptime(regexp_extract(bare, '^\d\d?-\d\d?-\d{4}$'), '%d-%m-%Y') AS fixed
    FROM raw_orders
)
SELECT order_id, customer_id, coalesce(standard, fixed) AS order_date, status, region_code,
       fixed IS NOT NULL AS date_was_fixed, coalesce(standard, fixed) IS NULL AS date_unparseable
FROM parsed
