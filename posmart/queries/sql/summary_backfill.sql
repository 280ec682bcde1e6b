SELECT run_date, sale_date AS purchase_date,
       sum(amount) FILTER (delivery_date <= run_date) AS amount_daily,
       count(*) FILTER (delivery_date <= run_date) AS count_number,
       count(*) FILTER (delivery_date > run_date) AS missing_count
FROM readable_lines
JOIN (SELECT DISTINCT delivery_date AS run_date FROM transaction_source)
  ON sale_date BETWEEN run_date - 10 AND run_date
GROUP BY run_date, sale_date HAVING count_number > 0
