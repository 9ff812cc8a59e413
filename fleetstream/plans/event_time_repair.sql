-- Device time in UTC: zone-less local times moved by the vehicle's median distance from record time, in quarter hours.
WITH texts AS (
  SELECT "partition", "offset", vehicle_id, record_ts, payload_ts,
         CASE WHEN regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9-]{10}') THEN 'date'
              WHEN regexp_matches(json_extract_string(value, '$.timestamp'), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN 'zoned'
              ELSE 'local' END AS kind
  FROM parsed_records WHERE reason IS NULL
), shifts AS (
  SELECT vehicle_id, quantile_disc(epoch_us(record_ts) - epoch_us(payload_ts), 0.5) AS median
  FROM texts WHERE kind = 'local' GROUP BY vehicle_id
), moved AS (
  SELECT t.*, CASE kind WHEN 'zoned' THEN 0 WHEN 'local' THEN floor(median / 900000000.0 + 0.5)::BIGINT * 15 END AS shift_minutes
  FROM texts t LEFT JOIN shifts s ON s.vehicle_id = t.vehicle_id
)
SELECT "partition", "offset", vehicle_id, payload_ts + to_minutes(shift_minutes) AS event_ts, shift_minutes FROM moved
