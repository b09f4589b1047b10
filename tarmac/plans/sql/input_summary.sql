-- The year's distinct valid bookings, the clean searches and the booked routes.
SELECT CAST((SELECT count(*) FROM distinct_bookings WHERE year = 2013) AS BIGINT) AS bookings_in_year,
       CAST((SELECT count(*) FROM clean_searches) AS BIGINT) AS clean_searches,
       CAST((SELECT count(*) FROM booked_routes) AS BIGINT) AS booked_routes
