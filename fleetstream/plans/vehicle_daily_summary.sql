-- Per vehicle and UTC day: readings, windows, means and top speed.
SELECT vehicle_id, make_date(1970, 1, 1) + (epoch_us(record_ts) // 86400000000)::INTEGER AS day,
       count(*) AS readings,
       count(DISTINCT floor(epoch_us(record_ts) / 5000000)::BIGINT) AS windows,
       avg(speed::DOUBLE) AS avg_speed, avg(rpm::DOUBLE) AS avg_rpm,
       avg(fuel_level::DOUBLE) AS avg_fuel_level, avg(engine_temp::DOUBLE) AS avg_engine_temp,
       max(speed) AS max_speed
FROM accepted_readings GROUP BY 1, 2
