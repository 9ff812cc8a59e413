-- One row per topic record; landing copies are identical rows.
SELECT DISTINCT "partition", "offset", record_ts, value FROM vehicle_messages
