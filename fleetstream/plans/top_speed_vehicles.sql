-- The ten fastest vehicles on average among those with at least 60 readings.
WITH c AS (SELECT vehicle_id, avg(speed::DOUBLE) AS avg_speed, count(*) AS readings
           FROM accepted_readings GROUP BY vehicle_id HAVING count(*) >= 60),
r AS (SELECT *, row_number() OVER (ORDER BY avg_speed DESC, vehicle_id ASC) AS rank FROM c)
SELECT rank::INTEGER AS rank, vehicle_id, avg_speed, readings FROM r WHERE rank <= 10
