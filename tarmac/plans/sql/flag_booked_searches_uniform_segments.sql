-- The one-row-per-search flag over the uniform-segment clean searches.
SELECT s.*, CAST(CASE WHEN EXISTS (SELECT 1 FROM booked_routes_trimmed AS r
                                   WHERE r.dep_port = trim(s.Origin, ' ') AND r.arr_port = trim(s.Destination, ' '))
                      THEN 1 ELSE 0 END AS INTEGER) AS is_search_end_with_booking
FROM clean_searches_uniform AS s
