SELECT record_id, feed, CAST(len(f) AS INTEGER) AS field_count,
       CASE sign(len(f) - length(kinds)) WHEN -1 THEN 'short' WHEN 0 THEN 'exact' ELSE 'long' END AS shape,
       v[1] AS field_1, v[2] AS field_2, v[3] AS field_3, v[4] AS field_4, v[5] AS field_5,
       v[6] AS field_6, v[7] AS field_7, v[8] AS field_8, v[9] AS field_9, v[10] AS field_10,
       v[11] AS field_11, v[12] AS field_12, v[13] AS field_13
FROM (SELECT *, f[1:length(kinds)] AS v FROM split_records)
