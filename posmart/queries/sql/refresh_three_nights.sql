WITH aged AS (
    SELECT *, dense_rank() OVER (ORDER BY delivery_date DESC) AS nights FROM transaction_source
)
SELECT member AS staged_member,
       CASE nights WHEN 1 THEN coalesce(a.new_id, member)
                   WHEN 2 THEN coalesce(b.new_id, a.new_id, member)
                   ELSE coalesce(c.new_id, b.new_id, a.new_id, member) END AS final_member,
       count(*) AS line_count, sum(amount) AS amount
FROM aged
LEFT JOIN two_links a ON member = a.old_id
LEFT JOIN two_links b ON a.new_id = b.old_id
LEFT JOIN two_links c ON b.new_id = c.old_id
GROUP BY 1, 2
