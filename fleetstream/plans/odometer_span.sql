-- Odometer extremes per vehicle over positive odometer readings.
SELECT vehicle_id, min(odometer) AS min_odometer, max(odometer) AS max_odometer,
       max(odometer)::DOUBLE - min(odometer)::DOUBLE AS span
FROM accepted_readings WHERE odometer > 0 GROUP BY vehicle_id
