-- Distinct (dep_port, arr_port) of valid bookings, values as stored.
SELECT DISTINCT dep_port, arr_port FROM valid_bookings
