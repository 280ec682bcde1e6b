WITH cells AS (
    SELECT 'transaction_source' AS table_name, column_name, text
    FROM transaction_source UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        purchase_date, purchase_time, office, member, jan_code, posnumber, sheetnumber, dummy))
    UNION ALL
    SELECT 'jan_source', column_name, text
    FROM jan_source UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        jan_code, jan_name, item_code, check_flag, maker_code, brand_code, alt_item, dummy))
    UNION ALL
    SELECT 'member_source', column_name, text
    FROM member_source UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        member_code, sex, zip, belong, dummy))
    UNION ALL
    SELECT 'old_new_id_source', column_name, text
    FROM old_new_id_source UNPIVOT INCLUDE NULLS (text FOR column_name IN (old_id, new_id, dummy))
), frequencies AS (
    SELECT *, count(*) AS frequency FROM cells GROUP BY ALL
), text_columns AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE data_type = 'VARCHAR'
      AND table_name IN ('transaction_source', 'jan_source', 'member_source', 'old_new_id_source')
)
SELECT table_name, column_name, coalesce(max(frequency) FILTER (text IS NULL), 0) AS null_count,
       count(text) AS distinct_count,
       CAST(min(length(text)) AS INTEGER) AS min_length, CAST(max(length(text)) AS INTEGER) AS max_length,
       first(text ORDER BY frequency DESC, text) FILTER (text IS NOT NULL) AS top_value,
       max(frequency) FILTER (text IS NOT NULL) AS top_count
FROM text_columns LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name
