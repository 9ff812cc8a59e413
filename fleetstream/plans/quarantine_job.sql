-- One row per rejected record, with the first reason that applies.
SELECT "partition", "offset", record_ts, value, reason FROM rejected
