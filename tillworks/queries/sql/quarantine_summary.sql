WITH rejected AS (
    SELECT table_name,
           coalesce(fault.reason, if(conflicting, 'conflicting_key', 'duplicate_row')) AS reason,
           coalesce(fault.column_name, key_name) AS column_name
    FROM {cleaned_rows} WHERE NOT loads
)
SELECT *, count(*) AS rejected_rows, dense_rank() OVER (ORDER BY count(*) DESC) AS rank
FROM rejected GROUP BY table_name, reason, column_name
