-- Each reading with the watermark in force when its partition replays it.
SELECT "partition", "offset", record_ts,
       make_timestamp(max(epoch_us(record_ts)) OVER (PARTITION BY "partition" ORDER BY "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000) AS watermark
FROM accepted_readings
