-- The eight-column warehouse row of each window, with the clock fixed.
SELECT vehicle_id AS vehicleId,
       avg(speed)::FLOAT AS avg_speed, avg(rpm)::FLOAT AS avg_rpm, avg(fuel_level)::FLOAT AS avg_fuel_level,
       avg(engine_temp)::FLOAT AS avg_engine_temp, avg(battery_voltage)::FLOAT AS avg_battery_voltage,
       avg(odometer)::FLOAT AS avg_odometer,
       TIMESTAMP '2025-03-04 00:00:00' AS "timestamp"
FROM accepted_readings
GROUP BY vehicle_id, floor(epoch_us(record_ts) / 5000000)::BIGINT
