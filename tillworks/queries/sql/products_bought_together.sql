WITH members AS (
    SELECT order_id, product_id, product_name, count(*) AS lines
    FROM shop_order_items JOIN shop_products USING (product_id)
    GROUP BY ALL
)
SELECT a.product_id AS product_a_id, b.product_id AS product_b_id,
       a.product_name AS product_a, b.product_name AS product_b,
       sum(a.lines * b.lines)::BIGINT AS times_bought_together
FROM members a JOIN members b USING (order_id)
WHERE a.product_id < b.product_id
GROUP BY ALL
ORDER BY 5 DESC, 1, 2
LIMIT 50
