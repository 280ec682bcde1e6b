SELECT job_type, date_trunc('hour', start_time) AS hour_start, count(*) AS run_count,
       count(error_result.reason) AS failed_count, count(*) FILTER (state <> 'DONE') AS unfinished_count,
       min(start_time) FILTER (error_result.reason IS NOT NULL) AS first_failure
FROM run_history WHERE start_time IS NOT NULL GROUP BY ALL
