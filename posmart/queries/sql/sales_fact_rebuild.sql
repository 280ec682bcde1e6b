SELECT sold_at AS purchase_timestamp, CAST(sold_at AS DATE) AS purchase_date,
       strftime(sold_at, '%H:%M:%S') AS purchase_time,
       office, member, jan_code, amount, quantity, profit, posnumber, sheetnumber, dummy
FROM readable_lines
