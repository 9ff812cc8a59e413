-- Each vehicle's latest accepted GPS fix.
WITH p AS (
  SELECT "partition", "offset", vehicle_id, record_ts, payload_ts,
         json_extract(value, '$.gps.latitude')::VARCHAR::DOUBLE AS latitude,
         json_extract(value, '$.gps.longitude')::VARCHAR::DOUBLE AS longitude
  FROM parsed_records
  WHERE reason IS NULL
    AND coalesce(json_type(value, '$.gps.latitude'), 'NULL') <> 'NULL'
    AND coalesce(json_type(value, '$.gps.longitude'), 'NULL') <> 'NULL'
)
SELECT vehicle_id, latitude, longitude, record_ts, payload_ts
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY record_ts DESC, "partition" DESC, "offset" DESC) AS r FROM p)
WHERE r = 1
