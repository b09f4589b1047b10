-- The legs still booked under each record locator, in order of boarding.
WITH l AS (SELECT rloc, trim(brd_port, ' ') AS b, trim(off_port, ' ') AS o, sum(pax) AS pax,
                  min(CASE WHEN pax > 0 THEN CASE WHEN regexp_full_match(brd_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(brd_time, '%Y-%m-%d %H:%M:%S') END END) AS t
           FROM distinct_bookings WHERE rloc IS NOT NULL AND brd_port IS NOT NULL AND off_port IS NOT NULL GROUP BY 1, 2, 3)
SELECT rloc, list(b || '-' || o ORDER BY t, b || '-' || o) AS legs, CAST(max(pax) AS BIGINT) AS pax,
       min(t) AS first_boarding, max(t) AS last_boarding,
       last(o ORDER BY t, b || '-' || o) = first(b ORDER BY t, b || '-' || o) AS is_return
FROM l WHERE pax > 0 AND t IS NOT NULL GROUP BY rloc
