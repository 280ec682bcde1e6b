WITH files AS (
    SELECT target_day AS delivery_date, count(*) AS file_count, arg_max(passes, arrival_id) AS newest_passes
    FROM judged_uploads WHERE target_day IS NOT NULL GROUP BY target_day
), filled AS (
    SELECT delivery_date, count(*) AS line_count FROM loaded_lines WHERE fate <> 'leaves' GROUP BY ALL
), every_day AS (
    SELECT CAST(unnest(generate_series(min(delivery_date), max(delivery_date), INTERVAL 1 DAY)) AS DATE)
               AS delivery_date
    FROM files FULL JOIN filled USING (delivery_date)
)
SELECT delivery_date,
       CASE WHEN NOT newest_passes THEN 'refused' WHEN line_count > 0 THEN 'filled'
            WHEN newest_passes THEN 'emptied' ELSE 'never_sent' END AS state,
       coalesce(file_count, 0) AS file_count, coalesce(line_count, 0) AS line_count
FROM every_day LEFT JOIN files USING (delivery_date) LEFT JOIN filled USING (delivery_date)
