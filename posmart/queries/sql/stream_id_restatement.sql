SELECT coalesce(m.new_id, l.member) AS member, count(*) AS line_count, sum(amount) AS amount,
       count(DISTINCT l.member) AS card_count
FROM transaction_source l LEFT JOIN two_links m ON l.member = m.old_id
GROUP BY 1
