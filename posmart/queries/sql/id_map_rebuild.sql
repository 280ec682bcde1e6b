SELECT DISTINCT s.old_id, m.new_id, s.dummy
FROM old_new_id_source s
JOIN id_links l ON s.old_id = l.old_id AND s.new_id = l.new_id
JOIN two_links m ON s.old_id = m.old_id
