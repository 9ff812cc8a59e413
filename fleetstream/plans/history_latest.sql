-- Latest written row per warehouse key.
SELECT vehicle_id, window_start, window_end, n, avg_speed, avg_rpm, avg_fuel_level, avg_engine_temp,
       avg_battery_voltage, avg_odometer, batch_id, written_at
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id, window_start ORDER BY written_at DESC, batch_id DESC) AS r
      FROM rollup_history)
WHERE r = 1
