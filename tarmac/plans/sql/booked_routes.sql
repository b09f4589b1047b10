-- Distinct booked (dep_port, arr_port) pairs, values as stored.
SELECT dep_port, arr_port FROM booked_routes
