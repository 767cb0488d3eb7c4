SELECT row_number() OVER (ORDER BY sum(amount) DESC, product_id) AS rank,
       product_id, product_name, round(sum(amount), 2)::DOUBLE AS revenue
FROM {priced_lines}
JOIN shop_products USING (product_id)
JOIN shop_orders USING (order_id)
JOIN asked ON order_date::DATE BETWEEN first_day AND last_day
GROUP BY product_id, product_name
QUALIFY rank <= 3
