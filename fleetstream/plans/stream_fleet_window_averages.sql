-- Fleet-wide means of the windows the final watermark has closed.
WITH f AS (SELECT max(epoch_us(record_ts)) - 5000000 AS wm FROM accepted_readings)
SELECT make_timestamp(w * 5000000) AS window_start,
       count(DISTINCT vehicle_id) AS vehicles, count(*) AS n,
       avg(speed::DOUBLE) AS avg_speed, avg(rpm::DOUBLE) AS avg_rpm, avg(engine_temp::DOUBLE) AS avg_engine_temp
FROM (SELECT *, floor(epoch_us(record_ts) / 5000000)::BIGINT AS w FROM accepted_readings), f
WHERE (w + 1) * 5000000 <= f.wm
GROUP BY w
