SELECT l.* REPLACE (coalesce(m.new_id, l.member) AS member)
FROM transaction_source l LEFT JOIN two_links m ON l.member = m.old_id
