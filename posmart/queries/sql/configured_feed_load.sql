WITH renamed AS (
    SELECT r.*, regexp_extract(name, '^[^/]*/([^.]*)', 1) AS stem
    FROM routed_uploads r JOIN (SELECT DISTINCT arrival_id, name FROM landing_files) USING (arrival_id)
), uploads AS (
    SELECT arrival_id, feed, kinds, CASE WHEN feed = 'transaction' THEN delivery_date END AS target_day,
           if(feed = 'office', 'store_master', target_table) AS table_name,
           if(feed = 'office', 11, budget) AS budget
    FROM renamed WHERE feed IS NOT NULL
    UNION ALL
    SELECT arrival_id, 'coupon', 'IT', NULL, 'coupon_master', 0
    FROM renamed WHERE regexp_full_match(stem, 'coupon|diff_coupon_[0-9]{8}')
), records AS (
    SELECT record_id, arrival_id, feed, kinds,
           CASE WHEN feed = 'old_new_id' THEN string_split(record_text, ',')
                ELSE [if(starts_with(field, ''''), replace(field[2:-2], '''''', ''''), field)
                      FOR field IN regexp_extract_all(record_text || ',', '(''(?:[^'']|'''')*''|[^,]*),', 1)]
           END AS written,
           [if(field = '' OR feed = 'jan' AND field = '999999', NULL, field) FOR field IN written] AS f
    FROM landing_records JOIN uploads USING (arrival_id)
    QUALIFY feed <> 'member' OR record_id > min(record_id) OVER (PARTITION BY arrival_id)
), typed AS (
    SELECT *,
           [CASE upper(kinds[n])
                WHEN 'T' THEN f[n]
                WHEN 'I' THEN if(regexp_full_match(f[n], ' *[+-]?[0-9]+ *'),
                                 CAST(TRY_CAST(trim(f[n]) AS BIGINT) AS VARCHAR), NULL)
                ELSE if(regexp_full_match(f[n], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
                        CAST(TRY_CAST(trim(f[n]) AS DECIMAL(38, 9)) AS VARCHAR), NULL)
            END FOR n IN range(1, length(kinds) + 1)] AS v
    FROM records
), judged AS (
    SELECT arrival_id, v,
           feed = 'item' AND len(f) <> length(kinds)
           OR list_bool_or([v[n] IS NULL AND (f[n] IS NOT NULL OR kinds[n] = upper(kinds[n]))
                            FOR n IN range(1, length(kinds) + 1)]) AS bad
    FROM typed
), stored AS (
    SELECT arrival_id, table_name FROM uploads u
    WHERE (SELECT count(*) FROM judged j WHERE j.arrival_id = u.arrival_id AND bad) <= budget
      AND (feed <> 'transaction' OR target_day IS NOT NULL)
    QUALIFY feed = 'jan' OR arrival_id = max(arrival_id) OVER (PARTITION BY feed, target_day)
)
SELECT table_name, arrival_id,
       v[1] AS field_1, v[2] AS field_2, v[3] AS field_3, v[4] AS field_4, v[5] AS field_5,
       v[6] AS field_6, v[7] AS field_7, v[8] AS field_8, v[9] AS field_9, v[10] AS field_10,
       v[11] AS field_11, v[12] AS field_12, v[13] AS field_13
FROM judged JOIN stored USING (arrival_id)
WHERE NOT bad
