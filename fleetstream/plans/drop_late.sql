-- Readings whose window had closed when they arrived.
WITH t AS (
  SELECT *, max(epoch_us(record_ts)) OVER (PARTITION BY "partition" ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm,
         floor(epoch_us(record_ts) / 5000000)::BIGINT * 5000000 AS ws
  FROM accepted_readings
)
SELECT "partition", "offset", vehicle_id, record_ts, make_timestamp(ws) AS window_start, make_timestamp(wm) AS watermark
FROM t WHERE ws + 5000000 <= wm
