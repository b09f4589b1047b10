-- Valid booking rows of 2013.
SELECT * EXCLUDE (src_file, line_no, line, landed_at) FROM valid_bookings WHERE year = 2013
