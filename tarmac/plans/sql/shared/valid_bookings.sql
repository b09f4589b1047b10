-- Valid booking lines, copies kept, with their line identity.
SELECT * EXCLUDE (field_count, is_valid) FROM parsed_booking_lines WHERE is_valid
