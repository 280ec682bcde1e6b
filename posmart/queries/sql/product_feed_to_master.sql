SELECT * FROM (
    SELECT * EXCLUDE (delivery_date), CAST(NULL AS BIGINT) AS arrival_id FROM current_products
    UNION ALL
    SELECT f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], arrival_id
    FROM passing_records WHERE feed = 'jan'
)
QUALIFY row_number() OVER (
    PARTITION BY jan_code
    ORDER BY arrival_id DESC NULLS LAST, jan_name, item_code NULLS LAST, check_flag NULLS LAST,
             maker_code NULLS LAST, brand_code NULLS LAST, alt_item NULLS LAST, dummy) = 1
