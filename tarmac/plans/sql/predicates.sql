-- Valid booking rows passing the SQL and column predicates.
SELECT * EXCLUDE (src_file, line_no, line, landed_at) FROM valid_bookings
WHERE year = 2013 AND pax <= 10 AND arr_port IS NOT NULL AND month IS NOT NULL AND dep_port IS NOT NULL AND pax >= -10
