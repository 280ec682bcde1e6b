WITH stores AS (
    SELECT * FROM office_master
    QUALIFY row_number() OVER (
        PARTITION BY office_code ORDER BY office_name, region_code, region_name, zone_code) = 1
)
SELECT sale_month, CAST(3 - bit_count(grouping(region_code, zone_code, office)) AS INTEGER) AS depth,
       region_code, zone_code, office, sum(amount) AS amount, sum(profit) AS profit,
       count(DISTINCT (sale_date, office, posnumber, sheetnumber)) AS receipt_count,
       count(DISTINCT nullif(member, '0000000000')) AS member_count
FROM readable_lines LEFT JOIN stores ON office = office_code
GROUP BY sale_month, ROLLUP (region_code, zone_code, office)
