SELECT 'office_master' AS table_name, 'copied' AS status, count(*) AS row_count FROM office_master
UNION ALL SELECT 'item_master', 'copied', count(*) FROM item_master
UNION ALL SELECT 'alt_item_master', 'copied', count(*) FROM alt_item_master
UNION ALL SELECT 'maker_master', 'copied', count(*) FROM maker_master
UNION ALL SELECT 'brand_master', 'copied', count(*) FROM brand_master
UNION ALL SELECT 'jan', 'copied', count(DISTINCT jan_code) FROM jan_source
UNION ALL SELECT 'member', 'copied', count(DISTINCT member_code) FROM member_source
UNION ALL SELECT 'old_new_id', 'copied', count(DISTINCT (old_id, dummy))
          FROM old_new_id_source JOIN id_links USING (old_id, new_id)
UNION ALL SELECT 'transaction', 'copied', count(*) FROM readable_lines
UNION ALL SELECT 'transaction_summary', 'copied', count(*) FROM summary_days
UNION ALL SELECT 'update', 'skipped', NULL
