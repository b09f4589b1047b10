-- Distinct (dep_port, arr_port) of valid bookings.
SELECT dep_port, arr_port FROM booked_routes
