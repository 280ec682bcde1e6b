WITH RECURSIVE edges (a, b) AS (
    SELECT old_id, new_id FROM old_new_id_source UNION SELECT new_id, old_id FROM old_new_id_source
), reach (member_id, origin) AS (
    SELECT a, a FROM edges
    UNION
    SELECT b, origin FROM reach JOIN edges ON member_id = a WHERE origin < b
), grouped AS (
    SELECT member_id, min(origin) AS group_id FROM reach GROUP BY member_id
), spending AS (
    SELECT member AS member_id, count(*) AS line_count, sum(amount) AS amount
    FROM transaction_source GROUP BY member
)
SELECT member_id, group_id, count(*) OVER w AS group_size,
       CAST(coalesce(sum(line_count) OVER w, 0) AS BIGINT) AS group_lines,
       coalesce(sum(amount) OVER w, 0) AS group_amount
FROM grouped LEFT JOIN spending USING (member_id)
WINDOW w AS (PARTITION BY group_id)
