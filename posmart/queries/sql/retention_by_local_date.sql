SELECT delivery_date, count(*) FILTER (expired) AS deleted_count, count(*) FILTER (NOT expired) AS kept_count,
       coalesce(sum(amount) FILTER (NOT expired), 0) AS kept_amount
FROM (SELECT *, coalesce(sale_date < DATE '2022-05-01', false) AS expired FROM checked_lines)
GROUP BY delivery_date
