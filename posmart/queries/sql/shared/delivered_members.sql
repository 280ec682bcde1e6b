-- The least raw row of each member in each delivery, with its admission day as a date.
SELECT * REPLACE (
    CASE WHEN admission_date BETWEEN 10000000 AND 99999999
         THEN CAST(try_strptime(CAST(admission_date AS VARCHAR), '%Y%m%d') AS DATE)
    END AS admission_date)
FROM (
    SELECT * FROM member_source
    QUALIFY row_number() OVER (
        PARTITION BY member_code, delivery_date
        ORDER BY sex, birthyear, zip NULLS LAST, belong NULLS LAST, admission_date NULLS LAST,
                 dummy) = 1
)
