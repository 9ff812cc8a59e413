-- Each vehicle's newest metrics, position and trouble codes.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY record_ts DESC, "partition" DESC, "offset" DESC) AS k
  FROM accepted_readings
), g AS (
  SELECT vehicle_id, record_ts,
         json_extract(value, '$.gps.latitude')::VARCHAR::DOUBLE AS latitude,
         json_extract(value, '$.gps.longitude')::VARCHAR::DOUBLE AS longitude,
         row_number() OVER (PARTITION BY vehicle_id ORDER BY record_ts DESC, "partition" DESC, "offset" DESC) AS k
  FROM parsed_records
  WHERE reason IS NULL
    AND coalesce(json_type(value, '$.gps.latitude'), 'NULL') <> 'NULL'
    AND coalesce(json_type(value, '$.gps.longitude'), 'NULL') <> 'NULL'
), d AS (
  SELECT vehicle_id, record_ts, coalesce(json_extract_string(value, '$.diagnostics.dtcCodes[*]'), []) AS dtc_codes,
         row_number() OVER (PARTITION BY vehicle_id ORDER BY record_ts DESC, "partition" DESC, "offset" DESC) AS k
  FROM parsed_records
  WHERE reason IS NULL AND coalesce(json_type(value, '$.diagnostics'), 'NULL') <> 'NULL'
)
SELECT r.vehicle_id, r.record_ts AS last_seen, r.speed, r.fuel_level, r.engine_temp, r.odometer,
       g.latitude, g.longitude, g.record_ts AS position_ts, d.dtc_codes, d.record_ts AS diagnostics_ts
FROM r LEFT JOIN g ON g.vehicle_id = r.vehicle_id AND g.k = 1 LEFT JOIN d ON d.vehicle_id = r.vehicle_id AND d.k = 1
WHERE r.k = 1
