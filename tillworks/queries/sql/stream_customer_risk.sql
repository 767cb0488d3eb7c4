WITH placed AS (
    SELECT customer_id, order_id, min(order_date) AS moment
    FROM (FROM shop_orders UNION ALL BY NAME FROM order_feed)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, epoch_us(moment) - lag(epoch_us(moment)) OVER (PARTITION BY customer_id ORDER BY moment) AS micros
    FROM placed
)
SELECT customer_id, count(*) AS order_count, max(moment) AS last_order_date, avg(micros) / 86400e6 AS mean_gap_days,
       if(sum(micros) > count(micros) * 30 * 86400000000, 'At Risk', 'Active') AS risk_flag
FROM steps
GROUP BY customer_id
HAVING count(*) >= 2
