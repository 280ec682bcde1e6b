WITH sold AS (
    SELECT unnest(['jan', 'member']) AS feed, unnest([jan_code, member]) AS code, delivery_date, amount
    FROM transaction_source
), listed (feed, code, listed_on) AS (
    SELECT 'jan', jan_code, min(delivery_date) FROM jan_source GROUP BY jan_code
    UNION ALL
    SELECT 'member', member_code, min(delivery_date) FROM member_source GROUP BY member_code
)
SELECT feed, code, listed_on, CAST(listed_on - min(delivery_date) AS INTEGER) AS days_late,
       count(*) AS line_count, sum(amount) AS amount
FROM sold JOIN listed USING (feed, code)
WHERE delivery_date < listed_on
GROUP BY feed, code, listed_on
