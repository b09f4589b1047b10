-- Net passengers and distinct rows per (year, trimmed route).
SELECT year, trim(dep_port, ' ') AS dep_port, trim(arr_port, ' ') AS arr_port,
       CAST(sum(pax) AS BIGINT) AS pax, count(*) AS booking_rows
FROM distinct_bookings
WHERE year IS NOT NULL AND dep_port IS NOT NULL AND arr_port IS NOT NULL
GROUP BY 1, 2, 3
