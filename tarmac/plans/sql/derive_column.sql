-- Valid booking rows with a cancellation flag.
SELECT * EXCLUDE (src_file, line_no, line, landed_at), CAST(CASE WHEN pax < 0 THEN 1 ELSE 0 END AS INTEGER) AS is_cancellation
FROM valid_bookings
