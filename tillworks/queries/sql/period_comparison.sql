WITH asked AS (SELECT DATE '2024-03-01' AS first_day, DATE '2024-03-31' AS last_day)
SELECT * FROM {asked_comparison}
