SELECT sale_month, item_code1,
       CAST(row_number() OVER (PARTITION BY sale_month, item_code1 ORDER BY sum(amount) DESC, jan_code)
            AS INTEGER) AS sales_rank,
       jan_code, jan_name, sum(amount) AS amount, sum(quantity) AS quantity
FROM readable_lines JOIN current_products USING (jan_code) JOIN single_items USING (item_code)
WHERE item_code1 IS NOT NULL
GROUP BY sale_month, item_code1, jan_code, jan_name
QUALIFY sales_rank <= 10
