-- One reading per accepted record.
SELECT "partition", "offset", vehicle_id, record_ts, payload_ts,
       speed, rpm, fuel_level, engine_temp, battery_voltage, odometer
FROM accepted_readings
