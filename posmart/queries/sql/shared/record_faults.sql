-- The bad records, with the place and the reason of their first fault.
WITH places AS (
    SELECT *, unnest(range(1, length(kinds) + 1)) AS place FROM split_records
), judged AS (
    SELECT record_id, arrival_id, place,
           CASE WHEN f[place] IS NULL
                THEN CASE WHEN kinds[place] = upper(kinds[place]) THEN 'missing' END
                WHEN upper(kinds[place]) = 'I'
                     AND NOT (regexp_full_match(f[place], ' *[+-]?[0-9]+ *')
                              AND TRY_CAST(trim(f[place]) AS BIGINT) IS NOT NULL)
                THEN 'bad_number'
                WHEN kinds[place] = 'D'
                     AND NOT (regexp_full_match(
                                  f[place], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                              AND TRY_CAST(trim(f[place]) AS DECIMAL(38, 9)) IS NOT NULL)
                THEN 'bad_number' END AS reason
    FROM places
)
SELECT record_id, arrival_id, min(place) AS place, arg_min(reason, place) AS reason
FROM judged WHERE reason IS NOT NULL GROUP BY record_id, arrival_id
