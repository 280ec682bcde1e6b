SELECT purchase_date, purchase_time, office, member, jan_code, amount, quantity, profit,
       posnumber, sheetnumber, dummy
FROM readable_lines
