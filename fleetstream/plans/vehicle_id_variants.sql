-- Ids that differ only in letter case or surrounding white space.
SELECT upper(regexp_replace(vehicle_id, '^\s+|\s+$', '', 'g')) AS normal_id,
       list_sort(list(DISTINCT vehicle_id)) AS variants, count(*) AS readings
FROM accepted_readings GROUP BY 1 HAVING count(DISTINCT vehicle_id) >= 2
