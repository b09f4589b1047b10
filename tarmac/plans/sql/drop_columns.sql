-- Valid booking rows without the corrupt-record column.
SELECT * EXCLUDE (src_file, line_no, line, landed_at) FROM valid_bookings
