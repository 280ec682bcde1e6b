SELECT 'jan' AS feed, delivery_date, jan_code AS code, count(*) AS row_count,
       count(DISTINCT s) AS variant_count,
       concat_ws(',',
           CASE WHEN count(DISTINCT [jan_name]) > 1 THEN 'jan_name' END,
           CASE WHEN count(DISTINCT [item_code]) > 1 THEN 'item_code' END,
           CASE WHEN count(DISTINCT [check_flag]) > 1 THEN 'check_flag' END,
           CASE WHEN count(DISTINCT [maker_code]) > 1 THEN 'maker_code' END,
           CASE WHEN count(DISTINCT [brand_code]) > 1 THEN 'brand_code' END,
           CASE WHEN count(DISTINCT [alt_item]) > 1 THEN 'alt_item' END,
           CASE WHEN count(DISTINCT [dummy]) > 1 THEN 'dummy' END) AS differing_columns
FROM jan_source s GROUP BY delivery_date, jan_code HAVING count(*) > 1
UNION ALL
SELECT 'member', delivery_date, member_code, count(*), count(DISTINCT s),
       concat_ws(',',
           CASE WHEN count(DISTINCT [sex]) > 1 THEN 'sex' END,
           CASE WHEN count(DISTINCT [birthyear]) > 1 THEN 'birthyear' END,
           CASE WHEN count(DISTINCT [zip]) > 1 THEN 'zip' END,
           CASE WHEN count(DISTINCT [belong]) > 1 THEN 'belong' END,
           CASE WHEN count(DISTINCT [admission_date]) > 1 THEN 'admission_date' END,
           CASE WHEN count(DISTINCT [dummy]) > 1 THEN 'dummy' END)
FROM member_source s GROUP BY delivery_date, member_code HAVING count(*) > 1
