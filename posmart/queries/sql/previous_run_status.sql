SELECT run_id AS previous_run_id, error_result.reason AS error_reason, state,
       error_result.reason IS NOT NULL OR state <> 'DONE' AS rerun
FROM run_history WHERE job_type = 'QUERY' AND statement_type = 'SCRIPT'
QUALIFY row_number() OVER (ORDER BY start_time DESC NULLS LAST, run_id DESC) = 2
