-- Total, duplicate, distinct and corrupt booking data lines.
SELECT CAST((SELECT count(*) FROM parsed_booking_lines) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM valid_bookings) - (SELECT count(*) FROM distinct_bookings) AS BIGINT) AS duplicate_rows,
       CAST((SELECT count(*) FROM distinct_bookings) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM parsed_booking_lines WHERE NOT is_valid) AS BIGINT) AS corrupt_rows
