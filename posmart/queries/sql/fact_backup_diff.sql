WITH backup AS (
    SELECT * EXCLUDE (delivery_date) FROM readable_lines
    WHERE delivery_date < (SELECT max(delivery_date) FROM transaction_source)
), tonight AS (
    SELECT * EXCLUDE (delivery_date) FROM restated_lines
), surplus AS (
    SELECT sold_at, -amount AS change, true AS in_backup FROM (FROM backup EXCEPT ALL FROM tonight)
    UNION ALL
    SELECT sold_at, amount, false FROM (FROM tonight EXCEPT ALL FROM backup)
)
SELECT CAST(sold_at AS DATE) AS purchase_date, count(*) FILTER (in_backup) AS only_in_backup,
       count(*) FILTER (NOT in_backup) AS only_in_fact, sum(change) AS amount_change
FROM surplus GROUP BY 1
