-- Valid booking rows made distinct on all 38 parsed values (NULL equals NULL).
SELECT DISTINCT * EXCLUDE (src_file, line_no, line, landed_at) FROM valid_bookings
