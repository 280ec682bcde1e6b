-- The summary of the refresh on 2024-07-02 in Japan.
SELECT sale_date AS purchase_date, sum(amount) AS amount_daily, count(*) AS count_number
FROM readable_lines
WHERE sale_date BETWEEN DATE '2024-06-22' AND DATE '2024-07-02'
GROUP BY sale_date
