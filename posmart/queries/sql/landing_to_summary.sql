WITH changes AS (
    SELECT f[1] AS old_id, f[2] AS new_id FROM passing_records WHERE wins AND feed = 'old_new_id'
    UNION ALL
    SELECT old_id, new_id FROM old_new_id_source
    WHERE NOT EXISTS (SELECT 1 FROM judged_uploads WHERE wins AND feed = 'old_new_id')
), links AS (
    SELECT old_id, max(new_id) AS new_id FROM changes GROUP BY old_id
), sales AS (
    SELECT CAST(sold_at + INTERVAL 9 HOUR AS DATE) AS sale_date, amount,
           coalesce(b.new_id, a.new_id, member) AS member
    FROM loaded_lines
    LEFT JOIN links a ON member = a.old_id
    LEFT JOIN links b ON a.new_id = b.old_id
    WHERE fate <> 'leaves'
)
SELECT sale_date AS purchase_date, sum(amount) AS amount_daily, count(*) AS count_number,
       count(DISTINCT member) AS member_count
FROM sales WHERE sale_date BETWEEN DATE '2024-07-21' AND DATE '2024-07-31'
GROUP BY sale_date
