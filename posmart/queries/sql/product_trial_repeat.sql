WITH habits AS (
    SELECT jan_code, list_sort(list(DISTINCT sale_date)) AS days
    FROM restated_lines WHERE quantity > 0 AND member <> '0000000000'
    GROUP BY jan_code, member
), waits AS (
    SELECT jan_code, CASE WHEN days[2] - days[1] <= 90 THEN days[2] - days[1] END AS wait FROM habits
)
SELECT jan_code, count(*) AS trial_members, count(wait) AS repeat_members,
       count(wait) / count(*) AS repeat_rate, avg(wait) AS mean_days_to_repeat
FROM waits GROUP BY jan_code
