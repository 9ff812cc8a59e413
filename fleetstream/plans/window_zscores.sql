-- Each window's engine temperature mean against the vehicle's own windows.
WITH w AS (
  SELECT vehicle_id, make_timestamp(floor(epoch_us(record_ts) / 5000000)::BIGINT * 5000000) AS window_start,
         avg(engine_temp)::FLOAT AS avg_engine_temp
  FROM accepted_readings GROUP BY 1, 2
), s AS (
  SELECT *, avg(avg_engine_temp::DOUBLE) OVER (PARTITION BY vehicle_id) AS m,
            stddev_pop(avg_engine_temp::DOUBLE) OVER (PARTITION BY vehicle_id) AS sd,
            count(*) OVER (PARTITION BY vehicle_id) AS k
  FROM w
)
SELECT vehicle_id, window_start, avg_engine_temp,
       CASE WHEN k > 1 AND sd > 0 THEN (avg_engine_temp::DOUBLE - m) / sd END AS z
FROM s
