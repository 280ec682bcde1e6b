-- Each old card ID with every ID that its links lead to, itself only through a cycle.
WITH RECURSIVE walk (old_id, reached) AS (
    SELECT old_id, new_id FROM id_links WHERE old_id <> new_id
    UNION
    SELECT w.old_id, l.new_id FROM walk w JOIN id_links l ON w.reached = l.old_id
)
SELECT *, reached NOT IN (SELECT old_id FROM id_links WHERE old_id <> new_id) AS is_end FROM walk
