-- Window averages with 5-second windows placed by device time.
SELECT vehicle_id,
       make_timestamp(w * 5000000) AS window_start,
       make_timestamp((w + 1) * 5000000) AS window_end,
       count(*) AS n,
       avg(speed)::FLOAT AS avg_speed, avg(rpm)::FLOAT AS avg_rpm, avg(fuel_level)::FLOAT AS avg_fuel_level,
       avg(engine_temp)::FLOAT AS avg_engine_temp, avg(battery_voltage)::FLOAT AS avg_battery_voltage,
       avg(odometer)::FLOAT AS avg_odometer
FROM (SELECT *, floor(epoch_us(payload_ts) / 5000000)::BIGINT AS w FROM accepted_readings)
GROUP BY vehicle_id, w
