SELECT analysis, row_count, NULL::VARCHAR AS error
FROM (
    SELECT 'revenue_by_category' AS analysis, count(*) AS row_count FROM {revenue_by_category}
    UNION ALL SELECT 'top_customers', count(*) FROM {top_customers}
    UNION ALL SELECT 'monthly_order_counts', count(*) FROM {monthly_order_counts}
    UNION ALL SELECT 'customers_never_delivered', count(*) FROM {customers_never_delivered}
    UNION ALL SELECT 'products_returned_more_than_sold', count(*) FROM {products_returned_more_than_sold}
    UNION ALL SELECT 'return_rate_by_category', count(*) FROM {return_rate_by_category}
    UNION ALL SELECT 'regional_running_revenue', count(*) FROM {regional_running_revenue}
    UNION ALL SELECT 'product_rank_in_category', count(*) FROM {product_rank_in_category}
    UNION ALL SELECT 'customer_order_gaps', count(*) FROM {customer_order_gaps}
    UNION ALL SELECT 'monthly_spend_tiers', count(*) FROM {monthly_spend_tiers}
    UNION ALL SELECT 'customer_value_quartiles', count(*) FROM {customer_value_quartiles}
    UNION ALL SELECT 'yoy_monthly_revenue', count(*) FROM {yoy_monthly_revenue}
    UNION ALL SELECT 'customer_category_shift', count(*) FROM {customer_category_shift}
    UNION ALL SELECT 'cumulative_customer_revenue', count(*) FROM {cumulative_customer_revenue}
    UNION ALL SELECT 'cohort_retention', count(*) FROM {cohort_retention}
    UNION ALL SELECT 'products_bought_together', count(*) FROM {products_bought_together}
)
