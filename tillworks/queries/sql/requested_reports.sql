WITH trimmed AS (
    SELECT request_id,
           regexp_replace(COLUMNS(* EXCLUDE (request_id)), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM report_requests
), checked AS (
    SELECT request_id,
           try_cast(regexp_extract(replace(start_date, '0000', 'x'), '^\d{4}-\d\d?-\d\d?$') AS DATE) AS opens,
           try_cast(regexp_extract(replace(end_date, '0000', 'x'), '^\d{4}-\d\d?-\d\d?$') AS DATE) AS closes,
           CASE WHEN lower(coalesce(report_type, '')) NOT IN ('daily', 'weekly', 'monthly') THEN 'bad_type'
                WHEN opens IS NULL OR closes IS NULL THEN 'bad_date'
                WHEN opens > closes THEN 'bad_range'
                ELSE 'ok'
           END AS outcome
    FROM trimmed
), ranges AS (
    SELECT request_id,
           unnest([true, false]) AS is_current,
           unnest([opens, opens - (closes - opens + 1)::INTEGER]) AS first_day,
           unnest([closes, opens - 1]) AS last_day
    FROM checked
    WHERE outcome = 'ok'
), figures AS {range_metrics}
SELECT request_id, outcome,
       now.orders AS total_orders, round(now.amount, 2)::DOUBLE AS total_revenue, now.customers AS unique_customers,
       round(((now.orders - base.orders) * 100 / nullif(base.orders, 0))::DECIMAL(38, 10), 2)::DOUBLE
           AS orders_change_percent,
       round(((now.amount - base.amount) * 100 / nullif(base.amount, 0))::DECIMAL(38, 10), 2)::DOUBLE
           AS revenue_change_percent,
       round(((now.customers - base.customers) * 100 / nullif(base.customers, 0))::DECIMAL(38, 10), 2)::DOUBLE
           AS customers_change_percent
FROM checked
LEFT JOIN (FROM figures WHERE is_current) now USING (request_id)
LEFT JOIN (FROM figures WHERE NOT is_current) base USING (request_id)
