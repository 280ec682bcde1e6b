WITH twice_restated AS (
    SELECT coalesce(b.new_id, a.new_id, member) AS member,
           sale_date IS NOT NULL AND sale_time IS NOT NULL AS readable
    FROM checked_lines
    LEFT JOIN two_links a ON member = a.old_id
    LEFT JOIN two_links b ON a.new_id = b.old_id
)
SELECT 'jan' AS table_name, count(*) AS row_count, count(*) AS key_count FROM current_products
UNION ALL SELECT 'member', count(*), count(*) FROM current_members
UNION ALL SELECT 'old_new_id', count(DISTINCT (old_id, dummy)), count(DISTINCT old_id)
          FROM old_new_id_source JOIN id_links USING (old_id, new_id)
UNION ALL SELECT 'transaction_source', count(*), count(DISTINCT member) FROM twice_restated
UNION ALL SELECT 'transaction', count(*), count(DISTINCT member) FROM twice_restated WHERE readable
UNION ALL SELECT 'transaction_summary', count(*), count(*) FROM summary_days
UNION ALL SELECT 'update', 2, 1
