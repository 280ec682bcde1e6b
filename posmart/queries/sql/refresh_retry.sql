WITH previous AS (
    SELECT * FROM run_history WHERE job_type = 'QUERY' AND statement_type = 'SCRIPT'
    QUALIFY row_number() OVER (ORDER BY start_time DESC NULLS LAST, run_id DESC) = 2
), decision AS (
    SELECT max(run_id) AS previous_run_id, max(error_result.reason) AS error_reason, max(state) AS state,
           count(*) FILTER (error_result.reason IS NOT NULL OR state <> 'DONE') > 0 AS rerun
    FROM previous
)
SELECT *,
       CASE WHEN rerun THEN (SELECT count(DISTINCT jan_code) FROM jan_source) END AS product_count,
       CASE WHEN rerun THEN (SELECT count(DISTINCT member_code) FROM member_source) END AS member_count,
       CASE WHEN rerun THEN (SELECT count(*) FROM readable_lines) END AS fact_lines,
       CASE WHEN rerun THEN (SELECT coalesce(sum(amount_daily), 0) FROM summary_days) END AS summary_amount
FROM decision
