-- Fleet-wide readings and means per 5-second window.
SELECT make_timestamp(floor(epoch_us(record_ts) / 5000000)::BIGINT * 5000000) AS window_start,
       count(DISTINCT vehicle_id) AS vehicles, count(*) AS n,
       avg(speed::DOUBLE) AS avg_speed, avg(rpm::DOUBLE) AS avg_rpm, avg(engine_temp::DOUBLE) AS avg_engine_temp
FROM accepted_readings GROUP BY 1
