SELECT cell['customer_id']::BIGINT AS customer_id, cell['customer_name'] AS customer_name, cell['email'] AS email,
       cell['registration_date']::TIMESTAMP AS registration_date, cell['customer_type'] AS customer_type
FROM cleaned WHERE loads AND table_name = 'customers'
