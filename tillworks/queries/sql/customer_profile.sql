WITH history AS (
    SELECT customer_id, count(*) AS orders, max(order_date) AS last_order_date FROM shop_orders GROUP BY ALL
)
SELECT customer_id, customer_type,
       coalesce(strpos(email, '@') > 1 AND contains(email[strpos(email, '@'):], '.'), false) AS email_valid,
       coalesce(orders, 0) AS order_count, last_order_date,
       customer_id IN {customers_never_delivered} AS never_delivered,
       total_value, quartile_label, risk_flag, first_category, last_category
FROM shop_customers
LEFT JOIN history USING (customer_id)
LEFT JOIN {customer_value_quartiles} USING (customer_id)
LEFT JOIN (SELECT DISTINCT customer_id, risk_flag FROM {customer_order_gaps}) USING (customer_id)
LEFT JOIN {customer_category_shift} USING (customer_id)
