WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM order_feed)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, event_id)
)
SELECT order_id, row_number() OVER w AS period_no, status, changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, event_id)
