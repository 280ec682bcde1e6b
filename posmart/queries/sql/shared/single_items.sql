-- The least row of each category code.
SELECT * FROM item_master
QUALIFY row_number() OVER (
    PARTITION BY item_code
    ORDER BY item_code_name NULLS LAST, item_code1 NULLS LAST, item_code1_name NULLS LAST,
             item_code2 NULLS LAST, item_code2_name NULLS LAST, item_code3 NULLS LAST) = 1
