WITH multiplied AS (
    SELECT sale_month, amount,
           greatest(1, (SELECT count(*) FROM office_master WHERE office_code = l.office))
           * greatest(1, (SELECT count(*) FROM item_master m WHERE m.item_code = p.item_code))
           * greatest(1, (SELECT count(*) FROM maker_master m WHERE m.maker_code = p.maker_code))
           * greatest(1, (SELECT count(*) FROM brand_master m WHERE m.brand_code = p.brand_code))
           * greatest(1, (SELECT count(*) FROM alt_item_master WHERE alt_code = p.alt_item)) AS copies
    FROM readable_lines l LEFT JOIN current_products p USING (jan_code)
)
SELECT sale_month, count(*) AS fact_lines, sum(amount) AS fact_amount,
       CAST(sum(copies) AS BIGINT) AS wide_lines, sum(amount * copies) AS wide_amount,
       count(*) FILTER (copies > 1) AS multiplied_lines
FROM multiplied GROUP BY sale_month
