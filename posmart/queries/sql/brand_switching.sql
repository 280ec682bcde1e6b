WITH main_brands AS (
    SELECT member, item_code, sale_date, brand_code
    FROM readable_lines JOIN current_products USING (jan_code)
    WHERE quantity > 0 AND member <> '0000000000' AND item_code IS NOT NULL AND brand_code IS NOT NULL
    GROUP BY member, item_code, sale_date, brand_code
    QUALIFY row_number() OVER (
        PARTITION BY member, item_code, sale_date ORDER BY sum(amount) DESC, brand_code) = 1
), moves AS (
    SELECT member, item_code, brand_code AS from_brand,
           lead(brand_code) OVER (PARTITION BY member, item_code ORDER BY sale_date) AS to_brand
    FROM main_brands
)
SELECT item_code, from_brand, to_brand, count(*) AS move_count, count(DISTINCT member) AS member_count,
       count(*) / sum(count(*)) OVER (PARTITION BY item_code, from_brand) AS move_share
FROM moves WHERE to_brand IS NOT NULL GROUP BY item_code, from_brand, to_brand
