WITH members AS {basket_members},
twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS products
    FROM members a JOIN members b USING (order_id)
    WHERE b.product_id > a.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 5
), threes AS (
    SELECT order_id, list_append(s.products, product_id) AS products
    FROM twos s JOIN members USING (order_id)
    WHERE product_id > s.products[2]
    QUALIFY count(*) OVER (PARTITION BY s.products, product_id) >= 5
), fours AS (
    SELECT order_id, list_append(s.products, product_id) AS products
    FROM threes s JOIN members USING (order_id)
    WHERE product_id > s.products[3]
    QUALIFY count(*) OVER (PARTITION BY s.products, product_id) >= 5
)
SELECT array_to_string(products, ',') AS product_ids, len(products) AS set_size, count(*) AS order_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY products
