-- Valid booking lines, copies kept, typed, with their line identity.
SELECT * EXCLUDE (src_file, line_no, line, landed_at), src_file, line_no, landed_at FROM valid_bookings
