-- Distinct valid booking rows.
SELECT * FROM distinct_bookings
