WITH passing AS (
    SELECT *, early AND arrival_id = max(arrival_id) OVER (PARTITION BY feed, target_day, early) AS backed_up
    FROM judged_uploads
    JOIN (SELECT DISTINCT arrival_id, arrived_at < '2024-07-20' AS early FROM landing_files) USING (arrival_id)
    WHERE passes
), restored AS (
    SELECT purchase_date, purchase_time, amount, delivery_date FROM transaction_source
    ANTI JOIN passing ON backed_up AND target_day = transaction_source.delivery_date
    UNION ALL
    SELECT purchase_date, purchase_time, amount, delivery_date FROM uploaded_lines
    WHERE arrival_id IN (SELECT arrival_id FROM passing WHERE backed_up)
), final_lines AS (
    SELECT *, true AS was_restored FROM restored
    UNION ALL
    SELECT purchase_date, purchase_time, amount, delivery_date, false FROM uploaded_lines
    WHERE wins AND delivery_date NOT IN (SELECT delivery_date FROM restored)
)
SELECT 'transaction' AS feed,
       CAST(try_strptime(l.purchase_date || purchase_time, '%Y%m%d%H%M%S') - INTERVAL 9 HOUR AS DATE)
           AS purchase_date,
       count(*) FILTER (was_restored) AS restored_count, count(*) AS row_count, sum(amount) AS amount
FROM final_lines l
WHERE regexp_full_match(l.purchase_date, '[0-9]{8}') AND l.purchase_date >= '0001'
  AND try_strptime(l.purchase_date, '%Y%m%d') IS NOT NULL
  AND regexp_full_match(purchase_time, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
GROUP BY 2
UNION ALL
SELECT feed, NULL,
       coalesce(max(record_count - bad_count) FILTER (backed_up), 0),
       coalesce(max(record_count - bad_count) FILTER (wins), 0), NULL
FROM (SELECT unnest(['office', 'item', 'alt_item', 'maker', 'brand']) AS feed) LEFT JOIN passing USING (feed)
GROUP BY feed
