-- Booking lines that failed the layout.
SELECT src_file, line_no, line, CAST(field_count AS INTEGER) AS field_count FROM parsed_booking_lines WHERE NOT is_valid
