-- The staged lines with a real date and time.
SELECT *,
       CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
       sale_date + sale_time - INTERVAL 9 HOUR AS sold_at
FROM checked_lines
WHERE sale_date IS NOT NULL AND sale_time IS NOT NULL
