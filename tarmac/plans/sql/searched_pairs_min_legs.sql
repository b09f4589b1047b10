-- For each searched trimmed route, the fewest booked legs joining it (1 to 3).
WITH p AS (SELECT DISTINCT trim(Origin, ' ') AS origin, trim(Destination, ' ') AS destination FROM clean_searches
           WHERE Origin IS NOT NULL AND Destination IS NOT NULL AND trim(Origin, ' ') <> '' AND trim(Destination, ' ') <> ''
             AND trim(Origin, ' ') <> trim(Destination, ' ')),
r AS (SELECT a.src, a.dst, 1 AS hops FROM legs AS a
      UNION ALL SELECT a.src, b.dst, 2 FROM legs AS a JOIN legs AS b ON a.dst = b.src
      UNION ALL SELECT a.src, c.dst, 3 FROM legs AS a JOIN legs AS b ON a.dst = b.src JOIN legs AS c ON b.dst = c.src)
SELECT p.origin, p.destination, CAST(min(r.hops) AS INTEGER) AS min_legs
FROM p LEFT JOIN r ON r.src = p.origin AND r.dst = p.destination
GROUP BY 1, 2
