SELECT sale_month,
       CAST(4 - bit_count(grouping(item_code1, item_code2, item_code3, i.item_code)) AS INTEGER) AS depth,
       item_code1, item_code2, item_code3, i.item_code,
       count(*) AS line_count, sum(amount) AS amount, sum(quantity) AS quantity, sum(profit) AS profit
FROM readable_lines
LEFT JOIN current_products p USING (jan_code)
LEFT JOIN single_items i ON p.item_code = i.item_code
GROUP BY sale_month, ROLLUP (item_code1, item_code2, item_code3, i.item_code)
