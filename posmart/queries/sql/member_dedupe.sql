SELECT DISTINCT ON (member_code, delivery_date) * FROM member_source
ORDER BY sex, birthyear, zip NULLS LAST, belong NULLS LAST, admission_date NULLS LAST, dummy
