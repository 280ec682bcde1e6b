WITH lags AS (
    SELECT office, CAST(date_trunc('month', delivery_date) AS DATE) AS delivery_month,
           CAST(delivery_date - sale_date AS INTEGER) AS days
    FROM readable_lines
)
SELECT office, delivery_month, count(*) AS line_count, count(*) FILTER (days < 0) AS future_count,
       count(*) FILTER (days > 1) AS late_count, count(*) FILTER (days > 10) AS missed_summary_count,
       list(days ORDER BY days)[(count(*) * 99 + 99) // 100] AS p99_lag, max(days) AS max_lag
FROM lags GROUP BY office, delivery_month
