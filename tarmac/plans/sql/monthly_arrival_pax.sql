-- Net passengers and distinct rows per (year, month, trimmed arr_port).
SELECT year, month, trim(arr_port, ' ') AS arr_port, CAST(sum(pax) AS BIGINT) AS pax, count(*) AS booking_rows
FROM distinct_bookings
WHERE year IS NOT NULL AND month IS NOT NULL AND arr_port IS NOT NULL
GROUP BY 1, 2, 3
