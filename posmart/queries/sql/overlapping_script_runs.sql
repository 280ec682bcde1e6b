WITH runs AS (
    SELECT * FROM run_history
    WHERE job_type = 'QUERY' AND statement_type = 'SCRIPT' AND end_time > start_time
)
SELECT r.run_id, r.start_time, count(*) AS active_count, max(o.end_time) AS clear_at
FROM runs r
JOIN runs o ON o.start_time <= r.start_time AND o.end_time > r.start_time AND o.run_id <> r.run_id
GROUP BY ALL
