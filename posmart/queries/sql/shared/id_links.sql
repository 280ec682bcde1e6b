-- Each old card ID with its greatest new one.
SELECT old_id, max(new_id) AS new_id FROM old_new_id_source GROUP BY old_id
