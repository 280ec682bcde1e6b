WITH dated AS (
    SELECT *,
           min(delivery_date) OVER (PARTITION BY purchase_date, office, posnumber, sheetnumber)
               AS first_delivery
    FROM transaction_source
)
SELECT purchase_date, office, posnumber, sheetnumber, count(DISTINCT delivery_date) AS delivery_count,
       first_delivery, max(delivery_date) AS last_delivery,
       count(*) FILTER (delivery_date > first_delivery) AS later_lines,
       sum(amount) FILTER (delivery_date > first_delivery) AS later_amount
FROM dated GROUP BY ALL HAVING delivery_count > 1
