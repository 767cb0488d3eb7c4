WITH order_keys AS (
    SELECT try_cast(regexp_extract(order_id, '^[\t-\r\x85\pZ]*([+-]?[0-9]+)[\t-\r\x85\pZ]*$', 1) AS BIGINT) AS id
    FROM raw_orders
)
SELECT *,
       coalesce(
           try_cast(regexp_extract(order_id, '^[\t-\r\x85\pZ]*([+-]?[0-9]+)[\t-\r\x85\pZ]*$', 1) AS BIGINT)
               IN (SELECT id FROM order_keys),
           false
       ) AS has_order
FROM raw_order_items
