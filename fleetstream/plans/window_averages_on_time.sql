-- Window averages without the readings a record-by-record watermark drops.
WITH t AS (
  SELECT *, max(epoch_us(record_ts)) OVER (PARTITION BY "partition" ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm,
         floor(epoch_us(record_ts) / 5000000)::BIGINT AS w
  FROM accepted_readings
)
SELECT vehicle_id, make_timestamp(w * 5000000) AS window_start, make_timestamp((w + 1) * 5000000) AS window_end,
       count(*) AS n,
       avg(speed)::FLOAT AS avg_speed, avg(rpm)::FLOAT AS avg_rpm, avg(fuel_level)::FLOAT AS avg_fuel_level,
       avg(engine_temp)::FLOAT AS avg_engine_temp, avg(battery_voltage)::FLOAT AS avg_battery_voltage,
       avg(odometer)::FLOAT AS avg_odometer
FROM t WHERE NOT coalesce((w + 1) * 5000000 <= wm, false)
GROUP BY vehicle_id, w
