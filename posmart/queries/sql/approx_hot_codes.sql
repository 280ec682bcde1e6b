WITH cells AS (
    SELECT unnest(['member', 'jan_code']) AS column_name, unnest([member, jan_code]) AS code
    FROM transaction_source
)
SELECT column_name, code, count(*) AS line_estimate, (SELECT count(*) FROM transaction_source) AS total_lines
FROM cells GROUP BY column_name, code
HAVING count(*) * 500 >= (SELECT count(*) FROM transaction_source)
