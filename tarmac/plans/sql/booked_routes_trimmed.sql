-- Distinct booked routes after trimming both codes.
SELECT dep_port, arr_port FROM booked_routes_trimmed
