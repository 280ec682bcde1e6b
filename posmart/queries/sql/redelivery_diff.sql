WITH files AS (
    SELECT arrival_id, target_day AS delivery_date,
           lag(arrival_id) OVER (PARTITION BY target_day ORDER BY arrival_id) AS previous_arrival_id
    FROM judged_uploads WHERE passes AND feed = 'transaction'
), versions AS (
    SELECT * EXCLUDE (wins) FROM uploaded_lines
    UNION ALL SELECT *, NULL FROM transaction_source
), copies AS (
    SELECT f.arrival_id, v.amount,
           count(*) FILTER (v.arrival_id = f.arrival_id) AS now,
           count(*) FILTER (v.arrival_id IS NOT DISTINCT FROM f.previous_arrival_id) AS earlier
    FROM files f JOIN versions v USING (delivery_date)
    GROUP BY f.arrival_id, purchase_date, purchase_time, office, member, jan_code, amount, quantity,
             profit, posnumber, sheetnumber, dummy
)
SELECT arrival_id, delivery_date, previous_arrival_id,
       CAST(coalesce(sum(now - least(now, earlier)), 0) AS BIGINT) AS added_count,
       CAST(coalesce(sum(earlier - least(now, earlier)), 0) AS BIGINT) AS removed_count,
       CAST(coalesce(sum(least(now, earlier)), 0) AS BIGINT) AS unchanged_count,
       coalesce(sum(amount * (now - earlier)), 0) AS amount_change
FROM files LEFT JOIN copies USING (arrival_id)
WHERE previous_arrival_id IS NOT NULL OR delivery_date IN (SELECT delivery_date FROM transaction_source)
GROUP BY ALL
