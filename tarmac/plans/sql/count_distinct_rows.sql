-- Number of distinct valid booking rows.
SELECT count(*) AS distinct_rows FROM distinct_bookings
