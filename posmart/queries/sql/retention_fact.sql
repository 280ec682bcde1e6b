SELECT CAST(sold_at AS DATE) AS purchase_date,
       count(*) FILTER (expired) AS deleted_count, count(*) FILTER (NOT expired) AS kept_count,
       coalesce(sum(amount) FILTER (NOT expired), 0) AS kept_amount
FROM (SELECT *, sold_at < TIMESTAMP '2022-05-01 00:00:00' AS expired FROM readable_lines)
GROUP BY 1
