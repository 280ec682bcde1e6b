WITH bought AS (
    SELECT DISTINCT [purchase_date, office, posnumber, sheetnumber] AS basket, jan_code
    FROM readable_lines WHERE quantity > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY jan_code) AS baskets FROM bought
)
SELECT a.jan_code AS jan_code_a, b.jan_code AS jan_code_b, count(*) AS pair_count,
       a.baskets AS count_a, b.baskets AS count_b, count(*) / a.baskets AS confidence,
       count(*) * (SELECT count(DISTINCT basket) FROM bought) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.jan_code < b.jan_code
GROUP BY a.jan_code, b.jan_code, a.baskets, b.baskets HAVING count(*) >= 3
