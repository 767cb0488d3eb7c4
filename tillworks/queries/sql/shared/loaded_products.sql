SELECT cell['product_id']::BIGINT AS product_id, cell['product_name'] AS product_name, cell['category'] AS category,
       cell['subcategory'] AS subcategory, cell['cost_price']::DECIMAL(12, 2) AS cost_price
FROM cleaned WHERE loads AND table_name = 'products'
