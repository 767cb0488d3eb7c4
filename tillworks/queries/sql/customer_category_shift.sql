SELECT *, if(first_category IS DISTINCT FROM last_category, 'Yes', 'No') AS category_shift
FROM (
    SELECT customer_id,
           first(category ORDER BY order_date NULLS FIRST, order_id, item_id) AS first_category,
           last(category ORDER BY order_date NULLS FIRST, order_id, item_id) AS last_category
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
