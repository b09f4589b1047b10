-- Clean searches left-joined to the raw booked routes on trimmed codes.
SELECT s.*, r.dep_port, r.arr_port
FROM clean_searches AS s
LEFT JOIN booked_routes AS r
       ON trim(s.Origin, ' ') = trim(r.dep_port, ' ') AND trim(s.Destination, ' ') = trim(r.arr_port, ' ')
