WITH compared AS (
    SELECT office, sale_date, count(*) AS line_count,
           CAST(median(count(*)) OVER history AS DOUBLE) AS usual_count
    FROM readable_lines GROUP BY office, sale_date
    WINDOW history AS (
        PARTITION BY office, isodow(sale_date) ORDER BY sale_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER history >= 4
)
SELECT *,
       CASE WHEN line_count * 2 < usual_count THEN 'low'
            WHEN line_count > usual_count * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM compared
