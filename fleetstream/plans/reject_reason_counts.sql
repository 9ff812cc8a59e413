-- Rejected records per topic partition and reason.
SELECT "partition", reason, count(*) AS records FROM rejected GROUP BY 1, 2
