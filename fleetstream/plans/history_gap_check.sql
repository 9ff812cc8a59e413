-- Warehouse against a fresh backfill over the hours both cover.
WITH h AS (
  SELECT vehicle_id, window_start, n
  FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id, window_start ORDER BY written_at DESC, batch_id DESC) AS r
        FROM rollup_history) WHERE r = 1
), b AS (
  SELECT vehicle_id, make_timestamp(floor(epoch_us(record_ts) / 5000000)::BIGINT * 5000000) AS window_start, count(*) AS n
  FROM accepted_readings GROUP BY 1, 2
), rng AS (
  SELECT (SELECT min(window_start) FROM b) AS lo, (SELECT max(window_start) FROM h) AS hi
), j AS (
  SELECT coalesce(h.vehicle_id, b.vehicle_id) AS vehicle_id, coalesce(h.window_start, b.window_start) AS window_start,
         h.n AS n_history, b.n AS n_backfill
  FROM (SELECT h.* FROM h, rng WHERE window_start BETWEEN rng.lo AND rng.hi) h
  FULL OUTER JOIN (SELECT b.* FROM b, rng WHERE window_start BETWEEN rng.lo AND rng.hi) b
    ON h.vehicle_id = b.vehicle_id AND h.window_start = b.window_start
)
SELECT vehicle_id, window_start,
       CASE WHEN n_history IS NULL THEN 'missing_in_history' WHEN n_backfill IS NULL THEN 'missing_in_backfill'
            ELSE 'n_differs' END AS status,
       n_history, n_backfill
FROM j WHERE n_history IS NULL OR n_backfill IS NULL OR n_history <> n_backfill
