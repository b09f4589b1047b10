-- Corrupt data lines of both feeds per number of pieces.
SELECT 'bookings' AS source, CAST(field_count AS INTEGER) AS field_count, count(*) AS corrupt_lines
FROM parsed_booking_lines WHERE NOT is_valid GROUP BY 2
UNION ALL
SELECT 'searches', CAST(field_count AS INTEGER), count(*) FROM parsed_search_lines WHERE NOT is_valid GROUP BY 2
