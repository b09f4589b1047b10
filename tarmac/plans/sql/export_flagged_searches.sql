-- The flagged searches as written to CSV and read back (values kept exactly).
SELECT s.*, CAST(CASE WHEN r.dep_port IS NOT NULL OR r.arr_port IS NOT NULL THEN 1 ELSE 0 END AS INTEGER)
       AS is_search_end_with_booking
FROM clean_searches AS s
LEFT JOIN booked_routes AS r
       ON trim(s.Origin, ' ') = trim(r.dep_port, ' ') AND trim(s.Destination, ' ') = trim(r.arr_port, ' ')
