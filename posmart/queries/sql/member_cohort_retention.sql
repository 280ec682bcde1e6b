WITH followed AS (
    SELECT member, amount, CAST(date_trunc('month', admission_date) AS DATE) AS cohort_month,
           CAST(date_diff('month', cohort_month, sale_month) AS INTEGER) AS months_since
    FROM restated_lines JOIN current_members ON member = member_code
    WHERE member <> '0000000000' AND sale_date >= date_trunc('month', admission_date)
), sizes AS (
    SELECT cohort_month, count(DISTINCT member) AS cohort_size FROM followed GROUP BY cohort_month
)
SELECT cohort_month, months_since, count(DISTINCT member) AS active_members, sum(amount) AS amount,
       cohort_size, count(DISTINCT member) / cohort_size AS retention
FROM followed JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
