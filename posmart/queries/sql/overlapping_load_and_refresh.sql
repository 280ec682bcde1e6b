SELECT CAST(sold_at AS DATE) AS purchase_date, count(*) AS line_count, sum(amount) AS amount,
       CAST(0 AS BIGINT) AS only_in_staging, CAST(0 AS BIGINT) AS only_in_fact
FROM loaded_lines WHERE fate <> 'leaves' AND sold_at >= TIMESTAMP '2022-04-01 00:00:00'
GROUP BY 1
