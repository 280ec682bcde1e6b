SELECT sale_month, past.item_code AS item_code_then, p.item_code AS item_code_now,
       count(*) AS line_count, sum(amount) AS amount
FROM readable_lines l
ASOF LEFT JOIN delivered_products past ON l.jan_code = past.jan_code AND l.sale_date >= past.delivery_date
LEFT JOIN current_products p ON l.jan_code = p.jan_code
GROUP BY ALL
