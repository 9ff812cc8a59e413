-- The ten vehicles with the most readings.
WITH c AS (SELECT vehicle_id, count(*) AS readings FROM accepted_readings GROUP BY vehicle_id),
r AS (SELECT *, row_number() OVER (ORDER BY readings DESC, vehicle_id ASC) AS rank FROM c)
SELECT rank::INTEGER AS rank, vehicle_id, readings,
       readings::DOUBLE / (SELECT count(*) FROM accepted_readings) AS share
FROM r WHERE rank <= 10
