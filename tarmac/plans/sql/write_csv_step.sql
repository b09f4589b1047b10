-- The booked routes, as written to and read back from CSV.
SELECT dep_port, arr_port FROM booked_routes
