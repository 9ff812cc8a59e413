-- Counts of one rollup run over the whole topic in one batch.
WITH f AS (SELECT max(epoch_us(record_ts)) - 5000000 AS wm FROM accepted_readings)
SELECT (SELECT count(*) FROM vehicle_messages) AS rows_read,
       (SELECT count(*) FROM parsed_records) AS records,
       (SELECT count(*) FROM rejected) AS rejected,
       (SELECT count(*) FROM accepted_readings) AS accepted,
       (SELECT count(DISTINCT (vehicle_id, floor(epoch_us(record_ts) / 5000000)::BIGINT)) FROM accepted_readings, f
        WHERE (floor(epoch_us(record_ts) / 5000000)::BIGINT + 1) * 5000000 <= f.wm) AS windows_written,
       0::BIGINT AS late_dropped
