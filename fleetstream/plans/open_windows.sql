-- Windows ending after the final watermark.
WITH f AS (SELECT max(epoch_us(record_ts)) - 5000000 AS wm FROM accepted_readings)
SELECT vehicle_id, make_timestamp(w * 5000000) AS window_start, make_timestamp((w + 1) * 5000000) AS window_end,
       count(*) AS n, make_timestamp(any_value(f.wm)) AS watermark
FROM (SELECT *, floor(epoch_us(record_ts) / 5000000)::BIGINT AS w FROM accepted_readings), f
WHERE (w + 1) * 5000000 > f.wm
GROUP BY vehicle_id, w
