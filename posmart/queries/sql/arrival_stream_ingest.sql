SELECT feed, target_day AS delivery_date, arrival_id, record_count - bad_count AS row_count,
       bad_count AS skipped_count
FROM judged_uploads WHERE wins
