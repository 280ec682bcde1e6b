-- The readable lines after one night's restating.
SELECT l.* REPLACE (coalesce(m.new_id, l.member) AS member)
FROM readable_lines l LEFT JOIN two_links m ON l.member = m.old_id
