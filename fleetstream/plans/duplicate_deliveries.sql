-- Payloads published more than once at different offsets.
SELECT value, record_ts, count(*) AS copies,
       min({'p': "partition", 'o': "offset"}).p::INTEGER AS first_partition,
       min({'p': "partition", 'o': "offset"}).o::BIGINT AS first_offset
FROM (SELECT DISTINCT "partition", "offset", record_ts, value FROM vehicle_messages WHERE value IS NOT NULL)
GROUP BY value, record_ts HAVING count(*) >= 2
