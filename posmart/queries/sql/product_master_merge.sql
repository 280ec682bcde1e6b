SELECT * EXCLUDE (delivery_date),
       CASE WHEN delivery_date < (SELECT max(delivery_date) FROM jan_source) THEN 'kept'
            WHEN delivery_date > (SELECT min(delivery_date) FROM jan_source s WHERE s.jan_code = p.jan_code)
            THEN 'updated' ELSE 'inserted' END AS merge_action
FROM current_products p
