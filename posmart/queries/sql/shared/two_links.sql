-- Where one night's restating leads each old card ID.
SELECT a.old_id, coalesce(b.new_id, a.new_id) AS new_id
FROM id_links a LEFT JOIN id_links b ON a.new_id = b.old_id
