WITH cleaned AS {cleaned_rows},
shop_customers AS {loaded_customers},
shop_products AS {loaded_products},
shop_orders AS {loaded_orders},
shop_order_items AS {loaded_order_items}
SELECT * FROM {run_analyses}
