WITH pointers (feed, column_name) AS (
    VALUES ('office', 'office'), ('item', 'item_code'), ('maker', 'maker_code'),
           ('brand', 'brand_code'), ('alt_item', 'alt_item')
), kept_now (feed, code) AS (
    SELECT 'office', office_code FROM office_master
    UNION SELECT 'item', item_code FROM item_master
    UNION SELECT 'maker', maker_code FROM maker_master
    UNION SELECT 'brand', brand_code FROM brand_master
    UNION SELECT 'alt_item', alt_code FROM alt_item_master
), kept_later (feed, code) AS (
    SELECT feed, f[1] FROM passing_records WHERE wins
    UNION
    SELECT * FROM kept_now WHERE feed NOT IN (SELECT feed FROM judged_uploads WHERE wins)
), reached AS (
    SELECT feed, code, count(*) AS line_count, sum(amount) AS amount
    FROM (
        SELECT unnest(['office', 'item', 'maker', 'brand', 'alt_item']) AS feed,
               unnest([office, item_code, maker_code, brand_code, alt_item]) AS code, amount
        FROM transaction_source LEFT JOIN current_products USING (jan_code)
    ) GROUP BY ALL
)
SELECT column_name, count(*) FILTER (now AND later) AS kept_codes,
       count(*) FILTER (now IS NULL) AS added_codes, count(*) FILTER (later IS NULL) AS dropped_codes,
       CAST(coalesce(sum(line_count) FILTER (later IS NULL), 0) AS BIGINT) AS orphaned_lines,
       coalesce(sum(amount) FILTER (later IS NULL), 0) AS orphaned_amount
FROM (SELECT *, true AS now FROM kept_now)
FULL JOIN (SELECT *, true AS later FROM kept_later) USING (feed, code)
JOIN pointers USING (feed)
LEFT JOIN reached USING (feed, code)
WHERE code IS NOT NULL
GROUP BY column_name
