WITH tiers AS (SELECT * FROM {customer_month_tiers} WHERE month IS NOT NULL)
SELECT strftime(month, '%Y-%m') AS revenue_month,
       coalesce(earlier.tier, 'Inactive') AS from_tier,
       coalesce(tiers.tier, 'Inactive') AS to_tier,
       count(*) AS customer_count
FROM tiers
FULL JOIN (SELECT customer_id, month + INTERVAL 1 MONTH AS month, tier FROM tiers) earlier USING (customer_id, month)
GROUP BY ALL
