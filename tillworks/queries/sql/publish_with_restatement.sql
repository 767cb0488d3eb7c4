WITH cleaned AS {cleaned_next_rows},
outcome AS (SELECT count(*) FILTER (own_error OR repeated_key) = 0 AS replaced FROM cleaned),
earlier AS {lines_by_month},
later AS (
    SELECT * FROM (
        WITH shop_orders AS {loaded_orders}, shop_order_items AS {loaded_order_items}
        SELECT * FROM {lines_by_month}
    ) WHERE (FROM outcome)
    UNION ALL SELECT * FROM earlier WHERE NOT (FROM outcome)
), entries AS (
    SELECT order_month, 'before' AS part, amount FROM earlier
    UNION ALL SELECT order_month, 'after', amount FROM later
    UNION ALL SELECT order_month, 'added', amount FROM later ANTI JOIN earlier USING (item_id)
    UNION ALL SELECT order_month, 'dropped', -amount FROM earlier ANTI JOIN later USING (item_id)
    UNION ALL SELECT e.order_month, 'moved', -e.amount FROM earlier e JOIN later l USING (item_id)
    UNION ALL SELECT l.order_month, 'moved', e.amount FROM earlier e JOIN later l USING (item_id)
    UNION ALL SELECT l.order_month, 'corrected', l.amount - e.amount FROM earlier e JOIN later l USING (item_id)
)
SELECT order_month, replaced,
       round(sum(if(part = 'before', amount, 0)), 2)::DOUBLE AS revenue_before,
       round(sum(if(part = 'added', amount, 0)), 2)::DOUBLE AS added,
       round(sum(if(part = 'dropped', amount, 0)), 2)::DOUBLE AS dropped,
       round(sum(if(part = 'moved', amount, 0)), 2)::DOUBLE AS moved,
       round(sum(if(part = 'corrected', amount, 0)), 2)::DOUBLE AS corrected,
       round(sum(if(part = 'after', amount, 0)), 2)::DOUBLE AS revenue_after
FROM entries, outcome
GROUP BY ALL
