SELECT (SELECT report_type FROM asked) AS report_type,
       metric, product_id, product_name, current_value, previous_value, percent_change
FROM (
    SELECT * FROM {asked_comparison}
    UNION ALL BY NAME
    SELECT 'top_product_' || rank AS metric, product_id, product_name, revenue AS current_value
    FROM {asked_top_products}
)
