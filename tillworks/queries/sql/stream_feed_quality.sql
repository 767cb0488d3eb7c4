SELECT date_trunc('hour', sent_at) AS hour_start,
       count(DISTINCT event_id) AS message_count,
       count(*) - count(DISTINCT event_id) AS repeated_rows,
       count(DISTINCT event_id) FILTER (sent_at > changed_at + INTERVAL 1 HOUR) AS late_messages,
       count(DISTINCT event_id) FILTER (customer_id IS NULL) AS missing_customers,
       count(DISTINCT event_id) FILTER (order_date IS NULL) AS undated,
       count(DISTINCT event_id) FILTER (order_date > sent_at) AS future_dated
FROM order_feed
GROUP BY 1
