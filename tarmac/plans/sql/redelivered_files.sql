-- Landed files whose full line sequence repeats an earlier landed file.
WITH f AS (
  SELECT 'bookings' AS source, src_file, min(landed_at) AS landed_at, count(*) AS file_lines,
         string_agg(line, chr(10) ORDER BY line_no) AS content
  FROM booking_lines GROUP BY src_file
  UNION ALL
  SELECT 'searches', src_file, min(landed_at), count(*), string_agg(line, chr(10) ORDER BY line_no)
  FROM search_lines GROUP BY src_file),
r AS (SELECT *, first_value(src_file) OVER (PARTITION BY source, content ORDER BY landed_at, src_file) AS original_file
      FROM f)
SELECT source, src_file, original_file, file_lines FROM r WHERE src_file <> original_file
