-- Per landed booking file, the audit counts within that file alone.
SELECT f.src_file,
       CAST(coalesce(a.total, 0) AS BIGINT) AS total_rows,
       CAST(coalesce(a.valid, 0) - coalesce(d.n, 0) AS BIGINT) AS duplicate_rows,
       CAST(coalesce(d.n, 0) AS BIGINT) AS distinct_rows,
       CAST(coalesce(a.total, 0) - coalesce(a.valid, 0) AS BIGINT) AS corrupt_rows
FROM (SELECT DISTINCT src_file FROM booking_lines) AS f
LEFT JOIN (SELECT src_file, count(*) AS total, count(*) FILTER (WHERE is_valid) AS valid
           FROM parsed_booking_lines GROUP BY src_file) AS a ON a.src_file = f.src_file
LEFT JOIN (SELECT src_file, count(*) AS n
           FROM (SELECT DISTINCT * EXCLUDE (line_no, line, landed_at) FROM valid_bookings) GROUP BY src_file) AS d
       ON d.src_file = f.src_file
