-- The records of known feeds, with the list of their unquoted fields.
SELECT record_id, arrival_id, feed, kinds, record_text,
       list_transform(
           regexp_extract_all(record_text || ',', '(''(?:[^'']|'''')*''|[^,]*),', 1),
           lambda field: nullif(
               CASE WHEN starts_with(field, '''')
                    THEN replace(substr(field, 2, length(field) - 2), '''''', '''')
                    ELSE field END, '')) AS f
FROM landing_records JOIN routed_uploads USING (arrival_id)
WHERE feed IS NOT NULL
