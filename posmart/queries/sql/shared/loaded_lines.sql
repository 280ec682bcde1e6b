-- What the sales files do to staging: each line stays, leaves or enters. sold_at is null if unreadable.
WITH moved AS (
    SELECT *,
           CASE WHEN delivery_date IN (SELECT target_day FROM judged_uploads WHERE wins)
                THEN 'leaves' ELSE 'stays' END AS fate
    FROM transaction_source
    UNION ALL
    SELECT * EXCLUDE (arrival_id, wins), 'enters' FROM uploaded_lines WHERE wins
)
SELECT *,
       CASE WHEN regexp_full_match(purchase_date, '[0-9]{8}') AND purchase_date >= '0001'
                 AND regexp_full_match(purchase_time, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
            THEN try_strptime(purchase_date || purchase_time, '%Y%m%d%H%M%S') - INTERVAL 9 HOUR
       END AS sold_at
FROM moved
