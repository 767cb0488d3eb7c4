SELECT cell['order_id']::BIGINT AS order_id, cell['customer_id']::BIGINT AS customer_id,
       cell['order_date']::TIMESTAMP AS order_date, cell['status'] AS status, cell['region_code'] AS region_code
FROM cleaned WHERE loads AND table_name = 'orders'
