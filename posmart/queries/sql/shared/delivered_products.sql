-- The least row of each product in each delivery.
SELECT * FROM jan_source
QUALIFY row_number() OVER (
    PARTITION BY jan_code, delivery_date
    ORDER BY jan_name, item_code NULLS LAST, check_flag NULLS LAST, maker_code NULLS LAST,
             brand_code NULLS LAST, alt_item NULLS LAST, dummy) = 1
