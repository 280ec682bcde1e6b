-- The good records of the passing uploads.
SELECT r.arrival_id, r.feed, r.f, u.target_day, u.wins
FROM split_records r JOIN judged_uploads u USING (arrival_id)
WHERE u.passes AND r.record_id NOT IN (SELECT record_id FROM record_faults)
