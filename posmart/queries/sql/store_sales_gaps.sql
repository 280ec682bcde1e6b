WITH trading_days AS (
    SELECT office, sale_date, lag(sale_date) OVER (PARTITION BY office ORDER BY sale_date) AS earlier
    FROM readable_lines GROUP BY office, sale_date
)
SELECT office, earlier + 1 AS gap_start, sale_date - 1 AS gap_end,
       CAST(sale_date - earlier - 1 AS INTEGER) AS gap_days
FROM trading_days WHERE sale_date - earlier > 1
