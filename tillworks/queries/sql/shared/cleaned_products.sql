WITH named AS (
    SELECT * REPLACE (
        CASE WHEN product_name NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
             THEN product_name
        END AS product_name
    )
    FROM raw_products
)
SELECT * FROM (WITH raw_products AS (FROM named) SELECT * FROM {normalize_product_names})
