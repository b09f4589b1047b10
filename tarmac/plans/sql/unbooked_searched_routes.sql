-- Searched trimmed routes that no valid booking served.
SELECT trim(Origin, ' ') AS origin, trim(Destination, ' ') AS destination, count(*) AS searches
FROM clean_searches AS s
WHERE Origin IS NOT NULL AND Destination IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM booked_routes_trimmed AS r
                  WHERE r.dep_port = trim(s.Origin, ' ') AND r.arr_port = trim(s.Destination, ' '))
GROUP BY 1, 2
