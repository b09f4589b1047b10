-- Corrupt booking data lines with their raw text and field count.
SELECT src_file, line_no, line, landed_at, CAST(field_count AS INTEGER) AS field_count
FROM parsed_booking_lines WHERE NOT is_valid
