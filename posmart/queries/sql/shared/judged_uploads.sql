-- Each upload with its counts, whether it passes, and whether it is the last to do so for its target.
WITH counted AS (
    SELECT u.*,
           CASE WHEN feed = 'transaction' THEN delivery_date END AS target_day,
           (SELECT count(*) FROM landing_records r WHERE r.arrival_id = u.arrival_id) AS record_count,
           (SELECT count(*) FROM record_faults r WHERE r.arrival_id = u.arrival_id) AS bad_count
    FROM routed_uploads u
), checked AS (
    SELECT *,
           coalesce(bad_count <= budget AND (feed <> 'transaction' OR target_day IS NOT NULL), false)
               AS passes
    FROM counted
)
SELECT *,
       passes AND arrival_id = max(arrival_id) OVER (PARTITION BY feed, target_day, passes) AS wins
FROM checked
