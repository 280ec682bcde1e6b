SELECT office, CAST(isodow(sale_date) AS INTEGER) AS weekday, CAST(hour(sale_time) AS INTEGER) AS sale_hour,
       count(*) AS line_count, sum(amount) AS amount,
       count(DISTINCT (sale_date, posnumber, sheetnumber)) AS receipt_count,
       count(DISTINCT sale_date) AS day_count,
       count(*) FILTER (member <> '0000000000') / count(*) AS card_share
FROM readable_lines GROUP BY ALL
