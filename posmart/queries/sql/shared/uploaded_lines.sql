-- The typed lines of the passing sales files.
SELECT f[1] AS purchase_date, f[2] AS purchase_time, f[3] AS office, f[4] AS member, f[5] AS jan_code,
       TRY_CAST(trim(f[6]) AS DECIMAL(38, 9)) AS amount,
       TRY_CAST(trim(f[7]) AS DECIMAL(38, 9)) AS quantity,
       TRY_CAST(trim(f[8]) AS DECIMAL(38, 9)) AS profit,
       f[9] AS posnumber, f[10] AS sheetnumber, f[11] AS dummy,
       target_day AS delivery_date, arrival_id, wins
FROM passing_records WHERE feed = 'transaction'
