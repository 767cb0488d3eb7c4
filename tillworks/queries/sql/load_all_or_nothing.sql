WITH counted AS (
    SELECT table_name, row_count AS earlier_rows, count(loads) AS source_rows,
           count(*) FILTER (own_error OR repeated_key) AS error_rows
    FROM {shop_row_counts} LEFT JOIN {cleaned_rows} USING (table_name)
    GROUP BY ALL
)
SELECT table_name, source_rows, error_rows, sum(error_rows) OVER () = 0 AS replaced,
       if(replaced, source_rows, earlier_rows) AS stored_rows
FROM counted
