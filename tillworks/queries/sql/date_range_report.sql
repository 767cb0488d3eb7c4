WITH asked AS (SELECT 'weekly' AS report_type, DATE '2024-11-18' AS first_day, DATE '2024-11-24' AS last_day)
SELECT * FROM {asked_report}
