-- Every distinct topic record with its verdict, for DuckDB over the table
-- vehicle_messages.  Columns: partition, offset, record_ts, value, vehicle_id,
-- payload_ts, the six metrics (absent or null as 0.0) and reason (null when
-- the record is accepted).  An independent statement of the parse rules.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", record_ts, value FROM vehicle_messages
), obj AS (
  SELECT *,
    coalesce(CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj
  FROM rec
), typed AS (
  SELECT *,
    CASE WHEN is_obj THEN
      -- groups must be objects (or null); numbers must be numbers, or the
      -- three non-finite words for float fields; flags must be booleans;
      -- lists must be arrays
      coalesce(json_type(value, '$.telemetry'), 'NULL') IN ('NULL', 'OBJECT')
      AND coalesce(json_type(value, '$.gps'), 'NULL') IN ('NULL', 'OBJECT')
      AND coalesce(json_type(value, '$.diagnostics'), 'NULL') IN ('NULL', 'OBJECT')
      AND coalesce(json_type(value, '$.driverBehavior'), 'NULL') IN ('NULL', 'OBJECT')
      AND coalesce(json_type(value, '$.infotainment'), 'NULL') IN ('NULL', 'OBJECT')
      AND list_bool_and([
        coalesce(json_type(value, p), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
        OR (json_type(value, p) = 'VARCHAR' AND json_extract_string(value, p) IN ('NaN', 'Infinity', '-Infinity'))
        FOR p IN ['$.telemetry.speed', '$.telemetry.rpm', '$.telemetry.fuelLevel', '$.telemetry.engineTemp',
                  '$.telemetry.batteryVoltage', '$.telemetry.odometer',
                  '$.gps.latitude', '$.gps.longitude', '$.gps.altitude', '$.gps.speedOverGround', '$.gps.heading',
                  '$.diagnostics.engineLoad', '$.diagnostics.throttlePosition', '$.diagnostics.transmissionTemp',
                  '$.diagnostics.tirePressure',
                  '$.driverBehavior.acceleration', '$.driverBehavior.deceleration', '$.driverBehavior.steeringAngle']])
      AND list_bool_and([coalesce(json_type(value, p), 'NULL') IN ('NULL', 'BOOLEAN')
        FOR p IN ['$.driverBehavior.seatbeltFastened', '$.driverBehavior.airbagDeployed', '$.infotainment.bluetoothConnected']])
      AND list_bool_and([coalesce(json_type(value, p), 'NULL') IN ('NULL', 'ARRAY')
        FOR p IN ['$.diagnostics.dtcCodes', '$.infotainment.connectedDevices']])
    ELSE false END AS well_typed
  FROM obj
), fields AS (
  SELECT *,
    CASE WHEN well_typed THEN json_extract_string(value, '$.vehicleId') END AS vehicle_id,
    CASE WHEN well_typed THEN json_extract_string(value, '$.timestamp') END AS ts_text,
    CASE WHEN well_typed THEN [json_extract_string(value, p) FOR p IN ['$.telemetry.speed', '$.telemetry.rpm',
      '$.telemetry.fuelLevel', '$.telemetry.engineTemp', '$.telemetry.batteryVoltage', '$.telemetry.odometer']] END AS metric_text
  FROM typed
), timed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_cast(ts_text || 'T00:00:00Z' AS TIMESTAMPTZ)
      WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
        THEN try_cast(ts_text AS TIMESTAMPTZ)
      WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
        THEN try_cast(ts_text || 'Z' AS TIMESTAMPTZ)
    END AS payload_ts
  FROM fields
)
SELECT "partition", "offset", record_ts, value, vehicle_id, payload_ts,
  coalesce(metric_text[1]::FLOAT, 0)::FLOAT AS speed,
  coalesce(metric_text[2]::FLOAT, 0)::FLOAT AS rpm,
  coalesce(metric_text[3]::FLOAT, 0)::FLOAT AS fuel_level,
  coalesce(metric_text[4]::FLOAT, 0)::FLOAT AS engine_temp,
  coalesce(metric_text[5]::FLOAT, 0)::FLOAT AS battery_voltage,
  coalesce(metric_text[6]::FLOAT, 0)::FLOAT AS odometer,
  CASE
    WHEN NOT well_typed THEN 'malformed'
    WHEN vehicle_id IS NULL THEN 'missing_vehicle_id'
    WHEN payload_ts IS NULL THEN 'bad_timestamp'
    WHEN list_bool_or([coalesce(t IN ('NaN', 'Infinity', '-Infinity'), false) FOR t IN metric_text]) THEN 'non_finite_metric'
  END AS reason
FROM timed
