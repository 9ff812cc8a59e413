-- Warehouse keys written more than once.
SELECT vehicle_id, window_start, count(*) AS writes,
       count(DISTINCT (vehicle_id, window_start, window_end, n, avg_speed, avg_rpm, avg_fuel_level, avg_engine_temp,
                       avg_battery_voltage, avg_odometer)) AS versions,
       min(written_at) AS first_written, max(written_at) AS last_written
FROM rollup_history GROUP BY 1, 2 HAVING count(*) >= 2
