-- The old sink table folded to one row per distinct result.
SELECT vehicleId, avg_speed, avg_rpm, avg_fuel_level, avg_engine_temp, avg_battery_voltage, avg_odometer,
       min("timestamp") AS first_inserted, count(*) AS copies
FROM telemetry_sink GROUP BY ALL
