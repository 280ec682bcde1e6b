SELECT old_id, count(DISTINCT s.new_id) AS target_count, l.new_id AS chosen_id,
       first(s.new_id ORDER BY length(ltrim(s.new_id, '0')) DESC, ltrim(s.new_id, '0') DESC, s.new_id DESC)
           FILTER (regexp_full_match(s.new_id, '[0-9]+')) AS numeric_id,
       count(*) FILTER (s.new_id = l.new_id) > 1 AS tied,
       (SELECT count(*) FROM transaction_source WHERE member = old_id) AS line_count
FROM (SELECT DISTINCT * FROM old_new_id_source) s JOIN id_links l USING (old_id)
GROUP BY old_id, l.new_id HAVING count(*) > 1
