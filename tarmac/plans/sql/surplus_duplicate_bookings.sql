-- Each valid booking row seen n times comes out n-1 times.
SELECT * EXCLUDE (src_file, line_no, line, landed_at) FROM valid_bookings
EXCEPT ALL
SELECT * FROM distinct_bookings
