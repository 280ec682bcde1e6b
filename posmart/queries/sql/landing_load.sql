WITH outcomes AS (
    SELECT *,
           CASE WHEN feed IS NULL THEN 'unknown_feed'
                WHEN feed = 'transaction' AND target_day IS NULL THEN 'undated'
                WHEN NOT passes THEN 'failed'
                WHEN wins THEN 'current' ELSE 'superseded' END AS status
    FROM judged_uploads
)
SELECT arrival_id, feed, status,
       CASE WHEN status NOT IN ('unknown_feed', 'undated') THEN record_count END AS record_count,
       CASE WHEN status NOT IN ('unknown_feed', 'undated') THEN bad_count END AS bad_count,
       too_small OR NOT folder_ok OR NOT format_ok AS warned
FROM outcomes
