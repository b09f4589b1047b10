-- Clean searches per booked passenger on each trimmed route.
WITH s AS (SELECT trim(Origin, ' ') AS origin, trim(Destination, ' ') AS destination, count(*) AS searches
           FROM clean_searches WHERE Origin IS NOT NULL AND Destination IS NOT NULL GROUP BY 1, 2),
b AS (SELECT trim(dep_port, ' ') AS origin, trim(arr_port, ' ') AS destination, sum(pax) AS pax
      FROM distinct_bookings WHERE dep_port IS NOT NULL AND arr_port IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(s.origin, b.origin) AS origin, coalesce(s.destination, b.destination) AS destination,
       CAST(coalesce(s.searches, 0) AS BIGINT) AS searches, CAST(coalesce(b.pax, 0) AS BIGINT) AS booked_pax,
       CASE WHEN coalesce(b.pax, 0) > 0 THEN coalesce(s.searches, 0) / b.pax END AS ratio
FROM s FULL JOIN b ON s.origin = b.origin AND s.destination = b.destination
