-- Booked trimmed routes without any clean search, with their booking volume.
SELECT trim(dep_port, ' ') AS dep_port, trim(arr_port, ' ') AS arr_port, count(*) AS booking_rows,
       CAST(sum(pax) AS BIGINT) AS pax
FROM distinct_bookings AS b
WHERE dep_port IS NOT NULL AND arr_port IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_searches AS s
                  WHERE trim(s.Origin, ' ') = trim(b.dep_port, ' ') AND trim(s.Destination, ' ') = trim(b.arr_port, ' '))
GROUP BY 1, 2
