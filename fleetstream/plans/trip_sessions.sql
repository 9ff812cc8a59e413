-- Trips split at silences longer than 60 seconds.
WITH g AS (
  SELECT *, CASE WHEN max(epoch_us(record_ts)) OVER (PARTITION BY vehicle_id ORDER BY epoch_us(record_ts)
                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                   OR epoch_us(record_ts) - max(epoch_us(record_ts)) OVER (PARTITION BY vehicle_id ORDER BY epoch_us(record_ts)
                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 60000000
                 THEN 1 ELSE 0 END AS is_start
  FROM accepted_readings
), t AS (
  SELECT *, sum(is_start) OVER (PARTITION BY vehicle_id ORDER BY epoch_us(record_ts)
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip FROM g
)
SELECT vehicle_id, min(record_ts) AS trip_start, max(record_ts) AS trip_end, count(*) AS readings,
       avg(speed::DOUBLE) AS avg_speed
FROM t GROUP BY vehicle_id, trip
