WITH weeks AS (
    SELECT item_code, jan_code, ln(CAST(sum(quantity) AS DOUBLE)) AS y,
           ln(CAST(sum(amount) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE)) AS x
    FROM readable_lines JOIN current_products USING (jan_code)
    WHERE amount > 0 AND quantity > 0 AND item_code IS NOT NULL
    GROUP BY item_code, jan_code, date_trunc('week', sale_date)
), centred AS (
    SELECT item_code, jan_code, x - avg(x) OVER w AS x, y - avg(y) OVER w AS y
    FROM weeks WINDOW w AS (PARTITION BY jan_code)
)
SELECT item_code, count(DISTINCT jan_code) AS product_count, count(*) AS observation_count,
       CASE WHEN sum(x * x) < 0.000001 THEN NULL
            WHEN abs(sum(x * y) / sum(x * x)) < 0.000001 THEN 0
            ELSE sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY item_code
