-- Booking data lines with typed fields, field count and validity.
SELECT * EXCLUDE (field_count, is_valid), CAST(field_count AS INTEGER) AS field_count, is_valid
FROM parsed_booking_lines
