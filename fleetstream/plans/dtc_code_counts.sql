-- Messages and vehicles per diagnostic trouble code.
WITH c AS (
  SELECT "partition", "offset", vehicle_id,
         unnest(list_distinct(json_extract_string(value, '$.diagnostics.dtcCodes[*]'))) AS code
  FROM parsed_records
  WHERE reason IS NULL AND json_type(value, '$.diagnostics.dtcCodes') = 'ARRAY'
)
SELECT code, count(*) AS messages, count(DISTINCT vehicle_id) AS vehicles FROM c WHERE code IS NOT NULL GROUP BY code
