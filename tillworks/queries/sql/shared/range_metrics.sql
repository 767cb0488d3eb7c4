-- The three report metrics for each row of `ranges`, from its first_day to its last_day.
SELECT r.*,
       count(o.order_id) AS orders,
       coalesce(sum(o.amount), 0) AS amount,
       count(DISTINCT o.customer_id) + (count(o.order_id) > count(o.customer_id))::BIGINT AS customers
FROM ranges r LEFT JOIN {order_values} o ON o.day BETWEEN r.first_day AND r.last_day
GROUP BY ALL
