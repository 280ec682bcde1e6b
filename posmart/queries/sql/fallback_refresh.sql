SELECT coalesce(m.new_id, l.member) AS member, count(*) AS line_count, sum(amount) AS amount,
       count(*) FILTER (sale_date BETWEEN DATE '2024-06-22' AND DATE '2024-07-02') AS summary_lines,
       true AS degraded
FROM restated_lines l LEFT JOIN two_links m ON l.member = m.old_id
GROUP BY 1
