SELECT office, sale_date AS purchase_date, sum(amount) AS amount_daily, count(*) AS count_number,
       max(delivery_date) AS last_delivery
FROM readable_lines GROUP BY office, sale_date
