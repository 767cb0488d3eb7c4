SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY shared DESC, partner_id) AS rank,
       partner_id AS companion_id, shared AS shared_orders,
       shared / baskets AS confidence,
       shared / baskets / (partner_baskets / (SELECT count(DISTINCT order_id) FROM {basket_members})) AS lift
FROM {basket_pairs}
QUALIFY rank <= 5
