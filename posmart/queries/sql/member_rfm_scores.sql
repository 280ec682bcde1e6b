WITH measured AS (
    SELECT member, CAST(DATE '2024-07-02' - max(sale_date) AS INTEGER) AS recency_days,
           count(DISTINCT sale_date) AS visit_days, sum(amount) AS amount
    FROM restated_lines WHERE sale_date <= DATE '2024-07-02' AND member <> '0000000000'
    GROUP BY member
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM measured
