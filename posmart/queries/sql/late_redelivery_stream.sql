WITH files AS (
    SELECT target_day AS delivery_date, max(arrival_id) AS arrival_id, count(*) AS file_count
    FROM judged_uploads WHERE passes AND feed = 'transaction' GROUP BY target_day
), days AS (
    SELECT delivery_date, count(*) AS line_count, sum(amount) AS amount
    FROM loaded_lines WHERE fate <> 'leaves' GROUP BY delivery_date
)
SELECT delivery_date, arrival_id, coalesce(file_count, 0) AS file_count,
       coalesce(line_count, 0) AS line_count, coalesce(amount, 0) AS amount
FROM files FULL JOIN days USING (delivery_date)
