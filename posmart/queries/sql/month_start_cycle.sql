SELECT sale_month, count(*) FILTER (expired) AS purged_count, count(*) FILTER (NOT expired) AS line_count,
       coalesce(sum(amount) FILTER (NOT expired), 0) AS amount,
       count(DISTINCT member) FILTER (NOT expired) AS member_count
FROM (SELECT *, sold_at < TIMESTAMP '2022-04-01 00:00:00' AS expired FROM restated_lines)
GROUP BY sale_month
