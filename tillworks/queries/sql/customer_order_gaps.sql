WITH steps AS (
    SELECT customer_id, order_id, order_date,
           lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id) AS previous_order_date,
           epoch_us(order_date) - epoch_us(previous_order_date) AS micros
    FROM shop_orders
    WHERE customer_id IS NOT NULL
)
SELECT * EXCLUDE (micros),
       (micros + 4320000000) // 8640000000 / 10 AS days_gap,
       if(sum(micros) OVER own > count(micros) OVER own * 30 * 86400000000, 'At Risk', 'Active') AS risk_flag
FROM steps
WINDOW own AS (PARTITION BY customer_id)
QUALIFY count(micros) OVER own > 0
