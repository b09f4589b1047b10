-- Per feed and UTC landing day: files, data lines, corrupt lines and re-delivered files.
WITH l AS (
  SELECT 'bookings' AS source, x.src_file, x.landed_at, p.is_valid, p.line_no IS NOT NULL AS is_data
  FROM booking_lines AS x LEFT JOIN parsed_booking_lines AS p ON p.src_file = x.src_file AND p.line_no = x.line_no
  UNION ALL
  SELECT 'searches', x.src_file, x.landed_at, p.is_valid, p.line_no IS NOT NULL
  FROM search_lines AS x LEFT JOIN parsed_search_lines AS p ON p.src_file = x.src_file AND p.line_no = x.line_no)
SELECT source, CAST(landed_at AS DATE) AS landed_day, count(DISTINCT src_file) AS files,
       count(*) FILTER (WHERE is_data) AS data_lines,
       count(*) FILTER (WHERE is_data AND NOT is_valid) AS corrupt_lines,
       count(DISTINCT src_file) FILTER (WHERE src_file LIKE '%\_resend.dat' ESCAPE '\') AS redelivered_files
FROM l GROUP BY 1, 2
