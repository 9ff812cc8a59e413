-- One-minute averages weighted from the stored 5-second averages.
WITH five AS (
  SELECT vehicle_id, floor(epoch_us(record_ts) / 5000000)::BIGINT AS w, count(*) AS n,
         avg(speed)::FLOAT AS s, avg(rpm)::FLOAT AS r, avg(fuel_level)::FLOAT AS f,
         avg(engine_temp)::FLOAT AS e, avg(battery_voltage)::FLOAT AS b, avg(odometer)::FLOAT AS o
  FROM accepted_readings GROUP BY 1, 2
)
SELECT vehicle_id,
       make_timestamp((w // 12) * 60000000) AS window_start,
       make_timestamp((w // 12 + 1) * 60000000) AS window_end,
       sum(n) AS n,
       (sum(s::DOUBLE * n) / sum(n))::FLOAT AS avg_speed,
       (sum(r::DOUBLE * n) / sum(n))::FLOAT AS avg_rpm,
       (sum(f::DOUBLE * n) / sum(n))::FLOAT AS avg_fuel_level,
       (sum(e::DOUBLE * n) / sum(n))::FLOAT AS avg_engine_temp,
       (sum(b::DOUBLE * n) / sum(n))::FLOAT AS avg_battery_voltage,
       (sum(o::DOUBLE * n) / sum(n))::FLOAT AS avg_odometer
FROM five GROUP BY vehicle_id, w // 12
