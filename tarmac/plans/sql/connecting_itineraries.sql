-- Every chain of one to three flights on each searched route and day.
WITH f AS (SELECT DISTINCT trim(brd_port, ' ') AS a, trim(off_port, ' ') AS b, try_strptime(brd_time, '%Y-%m-%d %H:%M:%S') AS t, try_strptime(off_time, '%Y-%m-%d %H:%M:%S') AS u
           FROM valid_bookings WHERE regexp_full_match(brd_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND regexp_full_match(off_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND trim(brd_port, ' ') <> '' AND trim(off_port, ' ') <> ''),
g AS (SELECT * FROM f WHERE u > t),
q AS (SELECT DISTINCT trim(Origin, ' ') AS a, trim(Destination, ' ') AS b, CAST(Seg1Date AS DATE) AS d FROM valid_searches
      WHERE trim(Origin, ' ') <> '' AND trim(Destination, ' ') <> '' AND trim(Origin, ' ') <> trim(Destination, ' ') AND Seg1Date IS NOT NULL),
one AS (SELECT q.a, q.d, g.b, g.u, 1 AS n FROM (SELECT DISTINCT a, d FROM q) q JOIN g ON g.a = q.a AND CAST(g.t AS DATE) = q.d),
two AS (SELECT DISTINCT one.a, one.d, g.b, g.u, 2 AS n FROM one JOIN g ON g.a = one.b AND g.t >= one.u + INTERVAL 60 MINUTE AND g.t < one.d + INTERVAL 2 DAY),
three AS (SELECT DISTINCT two.a, two.d, g.b, g.u, 3 AS n FROM two JOIN g ON g.a = two.b AND g.t >= two.u + INTERVAL 60 MINUTE AND g.t < two.d + INTERVAL 2 DAY),
w AS (SELECT q.a, q.b, q.d, x.u, x.n FROM q JOIN (FROM one UNION ALL FROM two UNION ALL FROM three) x ON x.a = q.a AND x.b = q.b AND x.d = q.d WHERE x.u < q.d + INTERVAL 2 DAY)
SELECT a AS origin, b AS destination, d AS travel_day, min(u) AS arrival, CAST(arg_min(n, (u, n)) AS INTEGER) AS flights, min(u) FILTER (n = 1) AS direct_arrival FROM w GROUP BY a, b, d
