-- One row per upload, with its feed and day. A feed's kinds have one letter per field:
-- T is text, I an integer and D a decimal, in upper case where the field is required.
WITH feed_list (feed, target_table, budget, kinds) AS (
    VALUES ('transaction', 'transaction_source', 0, 'TTTTTDDDTTT'),
           ('jan', 'jan_source', 10, 'TTtttttT'),
           ('member', 'member_source', 40, 'TTIttiT'),
           ('old_new_id', 'old_new_id_source', 10, 'TTT'),
           ('office', 'office_master', 10, 'TTTTTTTTTTTTT'),
           ('item', 'item_master', 30, 'ttttttttt'),
           ('alt_item', 'alt_item_master', 70, 'TTTTTTTTT'),
           ('maker', 'maker_master', 4000, 'TTT'),
           ('brand', 'brand_master', 70, 'TTT')
), stems AS (
    SELECT DISTINCT *,
           CASE WHEN contains(name, '/')
                THEN split_part(substr(name, strpos(name, '/') + 1), '.', 1) END AS stem
    FROM landing_files
), named AS (
    SELECT *, regexp_full_match(stem, 'diff_.+_[0-9]{8}') AS dated FROM stems
)
SELECT arrival_id,
       'gs://' || bucket || '/' || name AS uri,
       size <= 100 AS too_small,
       starts_with(name, 'data/') AS folder_ok,
       contains(name, '.') AND substr(name, strpos(name, '.') + 1) = 'csv.gz' AS format_ok,
       feed,
       CASE WHEN dated AND feed IS NOT NULL AND right(stem, 8) >= '0001'
            THEN CAST(try_strptime(right(stem, 8), '%Y%m%d') AS DATE) END AS delivery_date,
       target_table, budget, kinds
FROM named
LEFT JOIN feed_list ON feed = CASE WHEN dated THEN substr(stem, 6, length(stem) - 14) ELSE stem END
