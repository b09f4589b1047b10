-- Booked routes with both codes trimmed.
SELECT dep_port, arr_port, trim(dep_port, ' ') AS dep_trim, trim(arr_port, ' ') AS arr_trim FROM booked_routes
