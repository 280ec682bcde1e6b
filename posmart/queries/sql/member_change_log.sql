WITH cells AS (
    SELECT member_code, delivery_date,
           unnest(['sex', 'birthyear', 'zip', 'belong', 'admission_date', 'dummy']) AS column_name,
           unnest([sex, CAST(birthyear AS VARCHAR), zip, belong, CAST(admission_date AS VARCHAR), dummy])
               AS new_value
    FROM delivered_members
)
SELECT member_code, delivery_date, column_name, lag(new_value) OVER w AS old_value, new_value
FROM cells
WINDOW w AS (PARTITION BY member_code, column_name ORDER BY delivery_date)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
