-- Typed booking rows plus the raw text of corrupt lines.
SELECT * EXCLUDE (src_file, line_no, line, landed_at, field_count, is_valid),
       CASE WHEN NOT is_valid THEN line END AS _corrupt_record
FROM parsed_booking_lines
