WITH categories AS (
    SELECT alt_code, first(alt_code2 ORDER BY alt_code_name, alt_code1, alt_code1_name, alt_code2) AS alt_code2
    FROM alt_item_master GROUP BY alt_code
), makers AS (
    SELECT maker_code, min(maker_name) AS maker_name FROM maker_master GROUP BY maker_code
), sold AS (
    SELECT CAST(date_trunc('quarter', sale_date) AS DATE) AS sale_quarter, alt_code2, maker_code, maker_name,
           sum(amount) AS amount, count(DISTINCT jan_code) AS product_count
    FROM readable_lines
    JOIN current_products USING (jan_code)
    JOIN categories ON alt_item = alt_code
    LEFT JOIN makers USING (maker_code)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN sum(amount) OVER w > 0
            THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER w AS DOUBLE) END AS amount_share
FROM sold WINDOW w AS (PARTITION BY sale_quarter, alt_code2)
