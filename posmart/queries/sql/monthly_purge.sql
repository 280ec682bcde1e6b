SELECT * EXCLUDE (sale_date, sale_time) FROM checked_lines
WHERE coalesce(sale_date + sale_time - INTERVAL 9 HOUR >= TIMESTAMP '2022-04-01 00:00:00', true)
