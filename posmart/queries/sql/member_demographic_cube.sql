WITH described AS (
    SELECT l.*, sex,
           CASE WHEN birthyear BETWEEN year(sale_date) - 119 AND year(sale_date)
                THEN CAST((year(sale_date) - birthyear) // 10 * 10 AS INTEGER) END AS age_band
    FROM restated_lines l LEFT JOIN current_members ON member = member_code
)
SELECT CAST(grouping(sex, age_band, office) AS INTEGER) AS total_mask, sex, age_band, office,
       count(*) AS line_count, sum(amount) AS amount,
       count(DISTINCT nullif(member, '0000000000')) AS member_count
FROM described GROUP BY CUBE (sex, age_band, office) HAVING count(*) > 0
