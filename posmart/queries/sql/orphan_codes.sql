WITH reached AS (
    SELECT unnest(['office', 'member', 'jan_code', 'item_code', 'maker_code', 'brand_code', 'alt_item'])
               AS column_name,
           unnest([office, nullif(member, '0000000000'), jan_code, item_code, maker_code, brand_code,
                   alt_item]) AS code,
           amount
    FROM transaction_source LEFT JOIN current_products USING (jan_code)
), listed (column_name, code) AS (
    SELECT 'office', office_code FROM office_master
    UNION SELECT 'member', member_code FROM member_source
    UNION SELECT 'jan_code', jan_code FROM jan_source
    UNION SELECT 'item_code', item_code FROM item_master
    UNION SELECT 'maker_code', maker_code FROM maker_master
    UNION SELECT 'brand_code', brand_code FROM brand_master
    UNION SELECT 'alt_item', alt_code FROM alt_item_master
)
SELECT column_name, code, count(*) AS line_count, sum(amount) AS amount
FROM reached ANTI JOIN listed USING (column_name, code)
WHERE code IS NOT NULL GROUP BY ALL
