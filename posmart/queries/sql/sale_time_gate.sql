SELECT delivery_date, purchase_date, purchase_time,
       CASE WHEN sale_date IS NULL AND sale_time IS NULL THEN 'both'
            WHEN sale_date IS NULL THEN 'date' ELSE 'time' END AS problem,
       count(*) AS line_count, sum(amount) AS amount
FROM checked_lines WHERE sale_date IS NULL OR sale_time IS NULL
GROUP BY ALL
