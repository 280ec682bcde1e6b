SELECT sale_date, office, posnumber, sheetnumber, min(sold_at) AS purchase_timestamp,
       max(member) AS member, count(*) AS line_count, count(DISTINCT jan_code) AS product_count,
       count(*) FILTER (quantity < 0) AS return_lines, sum(amount) AS amount, sum(profit) AS profit
FROM readable_lines GROUP BY ALL
