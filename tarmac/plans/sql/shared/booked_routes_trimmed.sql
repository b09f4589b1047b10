-- Distinct trimmed (dep_port, arr_port) of valid bookings; NULL stays NULL.
SELECT DISTINCT trim(dep_port, ' ') AS dep_port, trim(arr_port, ' ') AS arr_port FROM valid_bookings
