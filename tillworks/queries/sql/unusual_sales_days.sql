WITH sold AS (
    SELECT region_code, order_date::DATE AS day, sum(amount) AS amount
    FROM {priced_lines} JOIN shop_orders USING (order_id)
    GROUP BY ALL
), judged_days AS (
    SELECT DISTINCT region_code, day + 7 * unnest(range(14))::INTEGER AS sales_day FROM sold
), histories AS (
    SELECT j.region_code, sales_day, list(coalesce(amount, 0) ORDER BY weeks) AS amounts
    FROM (SELECT *, unnest(range(14))::INTEGER AS weeks FROM judged_days) j
    LEFT JOIN sold s ON s.region_code IS NOT DISTINCT FROM j.region_code AND s.day = sales_day - 7 * weeks
    WHERE sales_day < '2025-06-15'
    GROUP BY ALL
), medians AS (
    SELECT *, amounts[1] AS amount, list_sort(amounts[2:])[7] AS usual FROM histories
), deviations AS (
    SELECT *, list_sort([abs(earlier - usual) FOR earlier IN amounts[2:]])[7] AS deviation FROM medians
)
SELECT region_code, sales_day, round(amount, 2)::DOUBLE AS daily_revenue,
       round(usual, 2)::DOUBLE AS usual_revenue, round(deviation, 2)::DOUBLE AS usual_deviation,
       if(amount > usual, 'high', 'low') AS direction
FROM deviations WHERE deviation > 0 AND abs(amount - usual) > 5 * deviation
