WITH months AS (
    SELECT office, sale_month, sum(amount) AS amount FROM readable_lines GROUP BY ALL
)
SELECT m.*, one.amount AS amount_last_year, two.amount AS amount_two_years_ago,
       CASE WHEN one.amount > 0 THEN CAST(m.amount AS DOUBLE) / CAST(one.amount AS DOUBLE) END AS year_ratio,
       sum(m.amount) OVER (PARTITION BY m.office, year(m.sale_month) ORDER BY m.sale_month)
           AS amount_year_to_date
FROM months m
LEFT JOIN months one ON one.office = m.office AND one.sale_month = m.sale_month - INTERVAL 1 YEAR
LEFT JOIN months two ON two.office = m.office AND two.sale_month = m.sale_month - INTERVAL 2 YEAR
