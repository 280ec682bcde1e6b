WITH lines AS (
    SELECT amount, sale_date + sale_time - INTERVAL 9 HOUR AS sold_at,
           coalesce(sold_at >= TIMESTAMP '2022-04-01 00:00:00', true) AS stays,
           unnest(['staging', 'fact', 'backup']) AS area
    FROM checked_lines
)
SELECT area, coalesce(strftime(sold_at, '%Y-%m'), 'unreadable') AS sale_month,
       count(*) FILTER (stays) AS line_count,
       coalesce(sum(amount) FILTER (stays), 0) AS amount,
       line_count AS disk_count
FROM lines WHERE sold_at IS NOT NULL OR area = 'staging'
GROUP BY 1, 2
