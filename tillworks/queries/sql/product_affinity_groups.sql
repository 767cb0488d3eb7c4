WITH RECURSIVE links AS (
    SELECT * FROM {basket_pairs} WHERE shared >= 2 AND 20 * shared >= greatest(baskets, partner_baskets)
), reached(product_id, other_id) AS (
    SELECT product_id, product_id FROM shop_products
    UNION
    SELECT r.product_id, l.partner_id FROM reached r JOIN links l ON l.product_id = r.other_id
)
SELECT product_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
