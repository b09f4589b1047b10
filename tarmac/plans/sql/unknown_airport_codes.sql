-- Trimmed codes of valid bookings and searches that the airport list lacks.
WITH uses AS (
  SELECT 'dep_port' AS source_column, trim(dep_port, ' ') AS code FROM valid_bookings
  UNION ALL SELECT 'arr_port', trim(arr_port, ' ') FROM valid_bookings
  UNION ALL SELECT 'Origin', trim(Origin, ' ') FROM valid_searches
  UNION ALL SELECT 'Destination', trim(Destination, ' ') FROM valid_searches)
SELECT source_column, code, count(*) AS occurrences
FROM uses
WHERE code IS NOT NULL AND code <> '' AND code NOT IN (SELECT port FROM airports WHERE port IS NOT NULL)
GROUP BY 1, 2
