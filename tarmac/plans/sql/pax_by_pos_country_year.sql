-- Net passengers, rows and cancellation rows per point-of-sale country and year.
SELECT pos_ctry, year, CAST(sum(pax) AS BIGINT) AS pax, count(*) AS booking_rows,
       count(*) FILTER (WHERE pax < 0) AS cancelled_rows
FROM distinct_bookings GROUP BY 1, 2
