SELECT * EXCLUDE (delivery_date),
       CASE WHEN delivery_date < (SELECT max(delivery_date) FROM member_source) THEN 'kept'
            WHEN delivery_date >
                 (SELECT min(delivery_date) FROM member_source s WHERE s.member_code = m.member_code)
            THEN 'updated' ELSE 'inserted' END AS merge_action
FROM current_members m
