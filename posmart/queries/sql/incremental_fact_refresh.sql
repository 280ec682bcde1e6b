SELECT CAST(sold_at AS DATE) AS purchase_date,
       count(*) FILTER (fate = 'leaves') AS removed_count,
       count(*) FILTER (fate = 'enters') AS added_count,
       count(*) FILTER (fate <> 'leaves') AS line_count,
       coalesce(sum(amount) FILTER (fate <> 'leaves'), 0) AS amount
FROM loaded_lines WHERE sold_at IS NOT NULL
GROUP BY 1 HAVING bool_or(fate <> 'stays')
