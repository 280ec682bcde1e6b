SELECT sale_date, count(*) AS line_count, sum(amount) AS amount,
       count(DISTINCT member) AS member_count,
       count(*) FILTER (member IN (SELECT member_code FROM member_source)) AS known_member_lines,
       count(*) FILTER (jan_code IN (SELECT jan_code FROM jan_source)) AS known_product_lines,
       sum(amount) FILTER (sale_date BETWEEN DATE '2024-06-22' AND DATE '2024-07-02') AS summary_amount,
       TIMESTAMP '2024-07-02 07:00:00' AS refreshed_at
FROM restated_lines GROUP BY sale_date
