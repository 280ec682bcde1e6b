WITH uploaded AS (
    SELECT f[1] AS member_code, f[2] AS sex, TRY_CAST(trim(f[3]) AS BIGINT) AS birthyear, f[4] AS zip,
           f[5] AS belong, TRY_CAST(trim(f[6]) AS BIGINT) AS admission, f[7] AS dummy, arrival_id
    FROM passing_records WHERE feed = 'member'
    QUALIFY row_number() OVER (
        PARTITION BY member_code
        ORDER BY arrival_id DESC, sex, birthyear, zip NULLS LAST, belong NULLS LAST,
                 admission NULLS LAST, dummy) = 1
)
SELECT member_code, sex, birthyear, zip, belong,
       CASE WHEN admission BETWEEN 10000000 AND 99999999
            THEN CAST(try_strptime(CAST(admission AS VARCHAR), '%Y%m%d') AS DATE) END AS admission_date,
       dummy, arrival_id
FROM uploaded
UNION ALL
SELECT * EXCLUDE (delivery_date), NULL FROM current_members ANTI JOIN uploaded USING (member_code)
