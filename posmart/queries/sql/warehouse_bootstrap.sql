SELECT 'transaction_source' AS table_name, false AS created, 12 AS column_count, count(*) AS row_count
FROM transaction_source
UNION ALL SELECT 'office_master', false, 13, count(*) FROM office_master
UNION ALL SELECT 'item_master', false, 9, count(*) FROM item_master
UNION ALL SELECT 'alt_item_master', false, 9, count(*) FROM alt_item_master
UNION ALL SELECT 'maker_master', false, 3, count(*) FROM maker_master
UNION ALL SELECT 'brand_master', false, 3, count(*) FROM brand_master
UNION ALL VALUES ('jan_source', true, 8, 0), ('member_source', true, 7, 0),
                 ('old_new_id_source', true, 3, 0), ('jan', true, 8, 0), ('member', true, 7, 0),
                 ('update', true, 1, 1)
