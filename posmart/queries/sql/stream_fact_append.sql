SELECT sold_at AS purchase_timestamp, office, member, jan_code, item_code, maker_code, brand_code,
       amount, quantity, profit, posnumber, sheetnumber
FROM restated_lines LEFT JOIN current_products USING (jan_code)
