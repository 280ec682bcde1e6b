WITH compared AS (
    SELECT *, [jan_name, item_code, check_flag, maker_code, brand_code, alt_item, dummy] AS content
    FROM delivered_products
), starts AS (
    SELECT * FROM compared
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY jan_code ORDER BY delivery_date)
)
SELECT * EXCLUDE (content, delivery_date), CAST(row_number() OVER w AS INTEGER) AS version,
       delivery_date AS valid_from, lead(delivery_date) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY jan_code ORDER BY delivery_date)
