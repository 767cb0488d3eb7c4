SELECT strftime(month, '%Y-%m') AS revenue_month, tier AS spend_category, count(*) AS customer_count
FROM {customer_month_tiers}
GROUP BY ALL
