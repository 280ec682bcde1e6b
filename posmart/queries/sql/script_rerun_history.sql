SELECT *, coalesce(previous_reason IS NOT NULL OR previous_state <> 'DONE', false) AS rerun
FROM (
    SELECT run_id, lag(run_id) OVER w AS previous_run_id,
           lag(error_result.reason) OVER w AS previous_reason, lag(state) OVER w AS previous_state
    FROM run_history WHERE job_type = 'QUERY' AND statement_type = 'SCRIPT'
    WINDOW w AS (ORDER BY start_time NULLS FIRST, run_id)
)
