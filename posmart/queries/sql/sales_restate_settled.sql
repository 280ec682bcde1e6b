SELECT l.* REPLACE (coalesce(w.reached, l.member) AS member)
FROM transaction_source l LEFT JOIN (SELECT * FROM id_walks WHERE is_end) w ON l.member = w.old_id
