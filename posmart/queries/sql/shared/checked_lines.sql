-- Every staged line, with its Japan day and time of day where their text is real.
SELECT *,
       CASE WHEN regexp_full_match(purchase_date, '[0-9]{8}') AND purchase_date >= '0001'
            THEN CAST(try_strptime(purchase_date, '%Y%m%d') AS DATE) END AS sale_date,
       CASE WHEN regexp_full_match(purchase_time, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
            THEN CAST(try_strptime(purchase_time, '%H%M%S') AS TIME) END AS sale_time
FROM transaction_source
