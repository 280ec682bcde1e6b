WITH walked AS (
    SELECT old_id, coalesce(bool_or(is_end), true) AS settles, bool_or(reached = old_id) AS comes_back,
           coalesce(max(reached) FILTER (is_end), old_id) AS last_id,
           CAST(count(reached) AS INTEGER) AS steps
    FROM id_links LEFT JOIN id_walks USING (old_id) GROUP BY old_id
)
SELECT old_id,
       CASE WHEN settles THEN 'settles' WHEN comes_back THEN 'in_cycle' ELSE 'into_cycle' END AS outcome,
       CASE WHEN settles THEN last_id END AS final_id,
       CASE WHEN settles THEN steps END AS hops,
       CASE WHEN settles THEN (steps + 1) // 2 END AS refreshes_needed
FROM walked
