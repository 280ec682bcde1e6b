WITH feed_columns (feed, names) AS (
    VALUES ('transaction', ['purchase_date', 'purchase_time', 'office', 'member', 'jan_code', 'amount',
                            'quantity', 'profit', 'posnumber', 'sheetnumber', 'dummy']),
           ('jan', ['jan_code', 'jan_name', 'item_code', 'check_flag', 'maker_code', 'brand_code',
                    'alt_item', 'dummy']),
           ('member', ['member_code', 'sex', 'birthyear', 'zip', 'belong', 'admission_date', 'dummy']),
           ('old_new_id', ['old_id', 'new_id', 'dummy']),
           ('office', ['office_code', 'office_name', 'region_code', 'region_name', 'zone_code',
                       'zone_name', 'size', 'location', 'store_type', 'sub_type', 'pharmacy',
                       'alcohol', 'dummy']),
           ('alt_item', ['alt_code', 'alt_code_name', 'alt_code1', 'alt_code1_name', 'alt_code2',
                         'alt_code2_name', 'alt_code3', 'alt_code3_name', 'dummy']),
           ('maker', ['maker_code', 'maker_name', 'dummy']),
           ('brand', ['brand_code', 'brand_name', 'dummy'])
)
SELECT record_id, arrival_id, feed, names[place] AS column_name, reason, record_text,
       bad_count > budget AS over_budget
FROM record_faults
JOIN landing_records USING (record_id, arrival_id)
JOIN judged_uploads USING (arrival_id)
JOIN feed_columns USING (feed)
