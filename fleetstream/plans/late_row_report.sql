-- Per partition: readings, those behind the watermark, those dropped, largest lag.
WITH t AS (
  SELECT *, max(epoch_us(record_ts)) OVER (PARTITION BY "partition" ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm,
         floor(epoch_us(record_ts) / 5000000)::BIGINT * 5000000 AS ws
  FROM accepted_readings
)
SELECT "partition", count(*) AS readings,
       count(*) FILTER (WHERE epoch_us(record_ts) < wm) AS behind,
       count(*) FILTER (WHERE ws + 5000000 <= wm) AS dropped,
       coalesce(max((wm + 5000000 - epoch_us(record_ts)) / 1e6) FILTER (WHERE epoch_us(record_ts) < wm), 0.0) AS max_lag_s
FROM t GROUP BY 1
