-- The metrics of the one range in `asked` against as many days before it.
WITH ranges AS (
    SELECT true AS is_current, first_day, last_day FROM asked
    UNION ALL
    SELECT false, first_day - (last_day - first_day + 1)::INTEGER, first_day - 1 FROM asked
), figures AS (
    SELECT is_current,
           unnest(['total_orders', 'total_revenue', 'unique_customers']) AS metric,
           unnest([orders, amount, customers]) AS figure
    FROM {range_metrics}
)
SELECT metric,
       round(now.figure, 2)::DOUBLE AS current_value,
       round(base.figure, 2)::DOUBLE AS previous_value,
       round(((now.figure - base.figure) * 100 / nullif(base.figure, 0))::DECIMAL(38, 10), 2)::DOUBLE AS percent_change
FROM figures now JOIN figures base USING (metric)
WHERE now.is_current AND NOT base.is_current
