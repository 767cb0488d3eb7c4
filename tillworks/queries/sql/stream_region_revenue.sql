SELECT region_code, order_date::DATE AS order_date, count(DISTINCT order_id) AS order_count,
       round(sum(amount), 2)::DOUBLE AS daily_revenue
FROM {priced_feed_lines} JOIN {latest_order_messages} USING (order_id)
GROUP BY 1, 2
