SELECT arrival_id, feed, delivery_date, budget, record_count, bad_count, passes
FROM judged_uploads WHERE feed IS NOT NULL
