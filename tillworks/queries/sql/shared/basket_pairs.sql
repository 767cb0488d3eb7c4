-- Each pair of products in both directions, with the baskets that hold both and either.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM {basket_members}
)
SELECT a.product_id, b.product_id AS partner_id, a.baskets, b.baskets AS partner_baskets, count(*) AS shared
FROM members a JOIN members b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL
