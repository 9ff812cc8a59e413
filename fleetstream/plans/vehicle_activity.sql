-- When each vehicle was heard from.
SELECT vehicle_id, count(*) AS readings, min(record_ts) AS first_seen, max(record_ts) AS last_seen,
       count(DISTINCT floor(epoch_us(record_ts) / 5000000)::BIGINT) AS active_windows
FROM accepted_readings GROUP BY vehicle_id
