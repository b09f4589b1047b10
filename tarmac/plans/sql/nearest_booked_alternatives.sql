-- Every searched, never booked route against every booked one.
WITH p AS (SELECT port, radians(latitude) AS lat, radians(longitude) AS lon FROM airports WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
k AS (SELECT a.port AS a, b.port AS b, CAST(round(2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))))) AS BIGINT) AS km FROM p a, p b),
r AS (SELECT DISTINCT trim(dep_port, ' ') AS o, trim(arr_port, ' ') AS d FROM valid_bookings),
s AS (SELECT trim(Origin, ' ') AS o, trim(Destination, ' ') AS d, count(*) AS n FROM clean_searches GROUP BY 1, 2)
SELECT s.o AS origin, s.d AS destination, CAST(row_number() OVER w AS INTEGER) AS rank, r.o AS alt_origin, r.d AS alt_destination, x.km + y.km AS detour_km, s.n AS searches
FROM s JOIN k x ON x.a = s.o JOIN k y ON y.a = s.d JOIN r ON r.o = x.b AND r.d = y.b
WHERE s.o <> s.d AND r.o <> r.d AND (s.o, s.d) NOT IN (SELECT (o, d) FROM r WHERE o IS NOT NULL AND d IS NOT NULL)
WINDOW w AS (PARTITION BY s.o, s.d ORDER BY x.km + y.km, r.o, r.d)
QUALIFY row_number() OVER w <= 3
