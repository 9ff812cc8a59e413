-- Readings per 10 km/h speed bin.
SELECT (floor(speed / 10) * 10)::INTEGER AS bin, count(*) AS readings FROM accepted_readings GROUP BY 1
