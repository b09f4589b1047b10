-- Valid booking rows, copies kept.
SELECT * EXCLUDE (src_file, line_no, line, landed_at) FROM valid_bookings
