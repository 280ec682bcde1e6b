-- Level by level: a frequent set in a basket is extended by each greater code of that basket.
WITH RECURSIVE bought AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY purchase_date, office, posnumber, sheetnumber) AS basket,
           item_code
    FROM readable_lines JOIN current_products USING (jan_code)
    WHERE quantity > 0 AND item_code IS NOT NULL
), held (basket, codes, total) AS (
    SELECT DISTINCT basket, CAST([] AS VARCHAR[]), max(basket) OVER () FROM bought
    UNION ALL
    SELECT basket, list_append(codes, item_code), total
    FROM held JOIN bought USING (basket)
    WHERE len(codes) = 0 OR item_code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, item_code) >= greatest(5, (total + 499) // 500)
)
SELECT array_to_string(codes, ',') AS item_codes, CAST(len(codes) AS INTEGER) AS set_size,
       count(*) AS basket_count, count(*) / total AS support
FROM held WHERE len(codes) > 0 GROUP BY codes, total
