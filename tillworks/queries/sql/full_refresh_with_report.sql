WITH cleaned AS {cleaned_rows},
shop_products AS {loaded_products},
shop_orders AS {loaded_orders},
shop_order_items AS {loaded_order_items},
asked AS (SELECT 'monthly' AS report_type, DATE '2024-03-01' AS first_day, DATE '2024-03-31' AS last_day)
SELECT * FROM {asked_report}
