-- Records, accepted and rejected per 5-second window of record time.
SELECT make_timestamp(floor(epoch_us(record_ts) / 5000000)::BIGINT * 5000000) AS window_start,
       count(*) AS records,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM parsed_records GROUP BY 1
