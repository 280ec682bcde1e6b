WITH sold AS (
    SELECT jan_code, sum(amount) AS amount FROM readable_lines GROUP BY jan_code HAVING sum(amount) > 0
), ranked AS (
    SELECT *, row_number() OVER w AS sales_rank, sum(amount) OVER w AS so_far, sum(amount) OVER () AS total
    FROM sold WINDOW w AS (ORDER BY amount DESC, jan_code)
)
SELECT jan_code, amount, sales_rank, CAST(so_far AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN (so_far - amount) * 10 < total * 7 THEN 'A'
            WHEN (so_far - amount) * 10 < total * 9 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
